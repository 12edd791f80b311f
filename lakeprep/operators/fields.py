"""Column and nested-field operators.

A field path is a tuple of field names from the top of the schema. Arrays add no
name: ``("stops", "fees", "amount")`` walks into the struct items of ``stops``,
then into the struct items of each stop's ``fees``. Names are used literally, so a
field whose name contains a dot is addressed without ambiguity.

Everything here is a projection: Catalyst compiles it into the scan's stage, with
no shuffle and no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Path = tuple[str, ...]


def quote(name: str) -> str:
    """Quote one identifier part so dots and backticks in names are literal."""
    return "`" + name.replace("`", "``") + "`"


def top(name: str) -> Column:
    """A top-level column by its literal name."""
    return F.col(quote(name))


def as_path(path: Sequence[str] | str) -> Path:
    """Accept a tuple/list of names, or a dotted string for simple names."""
    if isinstance(path, str):
        return tuple(path.split("."))
    return tuple(path)


# ---------------------------------------------------------------------------
# Schema walk
# ---------------------------------------------------------------------------


def leaves(schema: T.StructType) -> list[tuple[Path, T.DataType]]:
    """Every leaf of a schema: struct fields at any depth, with arrays of structs
    entered under the same path; any other array is one leaf."""
    out: list[tuple[Path, T.DataType]] = []

    def walk(dtype: T.DataType, path: Path) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + (f.name,))
        elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            walk(dtype.elementType, path)
        else:
            out.append((path, dtype))

    walk(schema, ())
    return out


def _field(struct: T.StructType, name: str) -> T.StructField:
    for f in struct.fields:
        if f.name == name:
            return f
    raise ValueError(f"no field {name!r} in {struct.simpleString()}")


# ---------------------------------------------------------------------------
# drop_columns
# ---------------------------------------------------------------------------


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove top-level columns by name, matching case-insensitively and ignoring
    unknown names. The remaining columns keep their order."""
    wanted = {n.lower() for n in names}
    keep = [c for c in df.columns if c.lower() not in wanted]
    return df.select(*[top(c) for c in keep])


# ---------------------------------------------------------------------------
# drop_fields
# ---------------------------------------------------------------------------


def _prune_type(dtype: T.DataType, paths: list[Path]) -> T.DataType | None:
    """The type left after removing ``paths``; None when nothing is left."""
    if any(len(p) == 0 for p in paths):
        return None
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            sub = [p[1:] for p in paths if p[0] == f.name]
            if not sub:
                fields.append(f)
                continue
            new = _prune_type(f.dataType, sub)
            if new is not None:
                fields.append(T.StructField(f.name, new, f.nullable, f.metadata))
        return T.StructType(fields) if fields else None
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        new = _prune_type(dtype.elementType, paths)
        return T.ArrayType(new, dtype.containsNull) if new is not None else None
    raise ValueError(f"cannot walk into {dtype.simpleString()} for paths {paths}")


def _prune_col(col: Column, dtype: T.DataType, paths: list[Path]) -> Column:
    """Rebuild ``col`` without ``paths``; the caller has checked something is left.

    NULL structs, NULL lists and NULL items stay NULL (``dropFields``/``withField``
    and ``transform`` all return NULL on NULL input).
    """
    if isinstance(dtype, T.StructType):
        removed, changed = [], []
        for f in dtype.fields:
            sub = [p[1:] for p in paths if p[0] == f.name]
            if not sub:
                continue
            if _prune_type(f.dataType, sub) is None:
                removed.append(f.name)
            else:
                changed.append((f, sub))
        out = col
        for f, sub in changed:
            out = out.withField(quote(f.name), _prune_col(col.getField(f.name), f.dataType, sub))
        if removed:
            out = out.dropFields(*[quote(n) for n in removed])
        return out
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return F.transform(col, lambda item: _prune_col(item, dtype.elementType, paths))
    raise ValueError(f"cannot walk into {dtype.simpleString()}")


def drop_fields(df: DataFrame, paths: Iterable[Sequence[str] | str]) -> DataFrame:
    """Remove fields by path, inside structs and arrays of structs too.

    A struct left with no fields is removed with them (and so is an array whose
    items would be empty structs). Removing every column is an error.
    """
    paths = [as_path(p) for p in paths]
    exprs = []
    for f in df.schema.fields:
        sub = [p[1:] for p in paths if p and p[0] == f.name]
        if not sub:
            exprs.append(top(f.name))
            continue
        if _prune_type(f.dataType, sub) is None:
            continue
        exprs.append(_prune_col(top(f.name), f.dataType, sub).alias(f.name))
    if not exprs:
        raise ValueError("dropping these fields would leave no column")
    return df.select(*exprs)


# ---------------------------------------------------------------------------
# select_path
# ---------------------------------------------------------------------------


def path_values(col: Column, dtype: T.DataType, path: Path) -> tuple[Column, T.DataType]:
    """The values of ``path`` under ``col``.

    Through one array the result is an array of the leaf's values, in item order;
    through several arrays the inner lists are concatenated, where a NULL or
    empty inner list adds nothing. A NULL item stays a NULL value.
    """
    if not path:
        return col, dtype
    if isinstance(dtype, T.StructType):
        f = _field(dtype, path[0])
        return path_values(col.getField(f.name), f.dataType, path[1:])
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        _, inner_type = path_values(F.lit(None), dtype.elementType, path)
        if isinstance(inner_type, T.ArrayType) and _crosses_array(dtype.elementType, path):
            empty = F.array().cast(inner_type)
            nested = F.transform(
                col,
                lambda item: F.coalesce(path_values(item, dtype.elementType, path)[0], empty),
            )
            return F.flatten(nested), inner_type
        return (
            F.transform(col, lambda item: path_values(item, dtype.elementType, path)[0]),
            T.ArrayType(inner_type, True),
        )
    raise ValueError(f"cannot walk {path} into {dtype.simpleString()}")


def _crosses_array(dtype: T.DataType, path: Path) -> bool:
    """Whether walking ``path`` from ``dtype`` passes through another array of structs."""
    if not path:
        return False
    if isinstance(dtype, T.StructType):
        return _crosses_array(_field(dtype, path[0]).dataType, path[1:])
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return True
    return False


def select_path(df: DataFrame, path: Sequence[str] | str, alias: str | None = None) -> Column:
    """A column projecting one leaf by path (see ``path_values``)."""
    p = as_path(path)
    f = _field(df.schema, p[0])
    col, _ = path_values(top(f.name), f.dataType, p[1:])
    return col.alias(alias or p[-1])
