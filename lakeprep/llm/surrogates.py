"""Replace personal data by consistent stand-ins.

E-mail and IP addresses, phone, card, account (IBAN) and social security numbers, secret keys,
and names after a title are found by pattern. Each distinct entity of the whole corpus gets one surrogate of its kind,
drawn with a secret key: the same entity reads the same everywhere, however it is written,
and two entities never share one. A surrogate keeps the format of what it replaces, for names
also the script and the gender.

Only Spark expressions are used. Texts without personal data are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Titles by gender: English, German, French, Spanish, Russian.
MALE = "Mr|Herrn|Herr|Monsieur|Señor|господин|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|госпожа|Госпожа"
TITLE = f"(?:{FEMALE}|{MALE})"

PATTERN = "|".join(
    [
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
        rf"(?<![\p{{L}}\p{{N}}]){TITLE}\.? \p{{Lu}}\p{{L}}{{1,30}}(?:[ -]\p{{Lu}}\p{{L}}{{1,30}}){{0,2}}",
        r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
        r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[0-9A-Fa-f:]*::)(?=[0-9A-Fa-f:]*[0-9A-Fa-f]{3})(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4})(?![\w:])",
        r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?=[A-Z0-9 ]{0,10}\d{3})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
        r"(?<![\w+.-])(?!000|666|9)\d{3}[ -]\d{2}[ -]\d{4}(?![\w-])",
        r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
        r"(?<![\w+])\+\d(?:[ .()/-]{0,2}\d){7,14}(?!\d)",
        r"(?<![\w+(.-])(?:0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{4}|\d{3} \d{3}[ .-]\d{4})(?!\d)",
        r"(?<![\w+(.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]?\d{4}(?!\d)",
        r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    ]
)
#: What a text with personal data has at least; much quicker to look for.
HINT = rf"[0-9@]|:[A-Fa-f]{{0,4}}:|{TITLE}\.? \p{{Lu}}"

# Given names by script and gender.
GIVEN = {
    ("latin", "m"): "Adam Anton Carl David Felix Hugo Jonas Leo Martin Oscar Paul Simon".split(),
    ("latin", "f"): "Alma Anna Clara Diana Elena Eva Ida Julia Laura Maria Nora Vera".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Игорь Кирилл Максим Олег Павел Роман Юрий".split(),
    ("cyrillic", "f"): "Алина Анна Вера Галина Дарья Елена Ирина Ксения Лариса Мария Нина Ольга".split(),
}
# Syllables of surnames by script.
SYLLABLES = {
    "latin": "bar den fal gor hal ken lin mar nor per ros sen tal ver win".split(),
    "cyrillic": "бар вел гор дан зар кол лен мар нов пет рос сен тал фед шин".split(),
}


def find_entities(text: str | Column) -> Column:
    """All mentions of personal data in a text, in order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


#: A mention as parts: (kind, entity, as written). Parts without a kind stay as they are. Names
#: are taken word by word, so that "Mr. Ivo Adler" and "Mr. Adler" share their surname.
PARTS = f"""
CASE
  WHEN mention LIKE '%@%' THEN array(struct('email' AS kind, lower(mention) AS entity, mention AS shown))
  WHEN mention RLIKE '^{TITLE}' THEN transform(
    regexp_extract_all(mention, '[\\\\p{{L}}]+|[^\\\\p{{L}}]+', 0),
    (word, i) -> struct(
      CASE WHEN i = 0 OR word RLIKE '^[^\\\\p{{L}}]' THEN NULL
           WHEN i = size(regexp_extract_all(mention, '[\\\\p{{L}}]+|[^\\\\p{{L}}]+', 0)) - 1 THEN 'surname'
           WHEN mention RLIKE '^(?:{FEMALE})[^\\\\p{{L}}]' THEN 'given_f' ELSE 'given_m' END AS kind,
      lower(word) AS entity, word AS shown))
  WHEN mention RLIKE '^[0-9]+([.][0-9]+){{3}}$' THEN array(struct('ip' AS kind, mention AS entity, mention AS shown))
  WHEN mention RLIKE '^[0-9A-Fa-f]*:' THEN array(struct('ipv6' AS kind, lower(mention) AS entity, mention AS shown))
  WHEN mention RLIKE '^[A-Z]{{2}}[0-9]{{2}}[A-Z0-9 ]+$' THEN array(struct('iban' AS kind, lower(replace(mention, ' ', '')) AS entity, mention AS shown))
  WHEN mention RLIKE '^[0-9]{{3}}[ -][0-9]{{2}}[ -][0-9]{{4}}$' THEN array(struct('ssn' AS kind, {_digits('mention')} AS entity, mention AS shown))
  WHEN mention RLIKE '^[0-9A-Fa-f]{{32,}}$' THEN array(struct('secret' AS kind, lower(mention) AS entity, mention AS shown))
  WHEN mention RLIKE '^[0-9 -]+$' AND length({_digits('mention')}) >= 13 THEN array(struct('card' AS kind, {_digits('mention')} AS entity, mention AS shown))
  ELSE array(struct('phone' AS kind, {_digits('mention')} AS entity, mention AS shown))
END"""


def _surrogate(key: str) -> Column:
    """The surrogate of (kind, entity) at a given attempt; every attempt draws anew."""
    seed = F.concat_ws("\x1f", F.lit(key), "kind", "entity", "attempt")
    draw = lambda n: F.sha2(F.concat(seed, F.lit(f"\x1f{n}")), 256)
    number = lambda n: F.conv(F.substring(draw(n), 1, 12), 16, 10).cast("long")
    digits = F.translate(draw(0), "abcdef", "012345")
    letters = F.translate(draw(1), "0123456789", "ghijkmnpqr")

    def like(shown: Column) -> Column:
        """Letters for letters and digits for digits, other characters as they are."""
        one = lambda i: F.substring(shown, i, F.lit(1))
        at = lambda i: (i - 1) % 64 + 1
        pick = lambda i: (
            F.when(one(i).rlike("[0-9]"), F.substring(digits, at(i), F.lit(1)))
            .when(one(i).rlike("\\p{L}"), F.substring(letters, at(i), F.lit(1)))
            .otherwise(one(i))
        )
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shown)), pick), "")

    def pieces(names: list[str], count: Column, glue: str) -> Column:
        table = F.array(*map(F.lit, names))
        each = lambda i: F.element_at(table, (F.conv(F.substring(draw(2), i * 4 - 3, F.lit(4)), 16, 10).cast("long") % len(names) + 1).cast("int"))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.least(count, F.lit(16))), each), glue)

    def by_script(latin: Column, cyrillic: Column) -> Column:
        return F.when(F.col("entity").rlike("^\\p{IsCyrillic}"), cyrillic).otherwise(latin)

    entity = F.col("entity")
    top = F.regexp_extract("entity", "[.](com|net|org)$", 1)
    email = F.concat(like(F.substring_index("entity", "@", 1)), F.lit("@"), like(F.regexp_extract("entity", "@([^.]*)", 1)), F.lit(".example."), F.when(top == "", "org").otherwise(top))
    country = F.greatest(F.length("entity") - 10, F.lit(0))
    phone = F.concat(F.substring("entity", F.lit(1), country), F.substring(digits, F.lit(1), F.length("entity") - country))
    secret = F.substring(F.concat(draw(3), draw(4)), F.lit(1), F.length("entity"))
    ip = F.concat_ws(".", number(5) % 223 + 1, number(6) % 256, number(7) % 256, number(8) % 254 + 1)
    ipv6 = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(draw(3), 4 * k + 1, 4) for k in range(6)))
    iban = F.concat(F.substring("entity", 1, 2), F.substring(like(entity), F.lit(3), F.length("entity")))
    given = {g: by_script(*(pieces(GIVEN[s, g], F.col("attempt") + 1, "-") for s in ("latin", "cyrillic"))) for g in "mf"}
    surname = by_script(*(F.initcap(pieces(SYLLABLES[s], F.col("attempt") + 3, "")) for s in ("latin", "cyrillic")))
    kinds = {"email": email, "ip": ip, "ipv6": ipv6, "iban": iban, "ssn": F.substring(digits, 1, 9), "secret": secret, "card": F.substring(digits, F.lit(1), F.length("entity")), "given_m": given["m"], "given_f": given["f"], "surname": surname}
    return reduce(lambda done, kind: F.when(F.col("kind") == kind, kinds[kind]).otherwise(done), kinds, F.when(entity.isNotNull(), phone))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(``kind``, ``entity``, ``surrogate``) for distinct ``entities`` (``kind``, ``entity``).

    An entity draws again while its surrogate is another's or is itself an entity of the
    corpus, so surrogates are distinct and none names a real one."""
    pending, settled = entities.withColumn("attempt", F.lit(0)), None
    entities = entities.select("kind", F.col("entity").alias("taken"))
    while True:
        drawn = pending.withColumn("surrogate", _surrogate(key)).checkpoint()
        taken = entities if settled is None else entities.union(settled.select("kind", F.lower("surrogate")))
        first = drawn.groupBy("kind", F.lower("surrogate").alias("taken")).agg(F.min("entity").alias("entity"))
        free = first.join(taken, ["kind", "taken"], "left_anti").select("kind", "entity")
        won = drawn.join(free, ["kind", "entity"], "left_semi")
        settled = (won if settled is None else settled.union(won)).checkpoint()
        pending = drawn.join(free, ["kind", "entity"], "left_anti").withColumn("attempt", F.col("attempt") + 1).drop("surrogate").checkpoint()
        if pending.isEmpty():
            return settled.select("kind", "entity", "surrogate")


#: A surrogate in the form of what it replaces: digits into the old format, capitals as they were.
SHOWN = f"""
CASE
  WHEN kind IS NULL THEN shown
  WHEN kind = 'iban' THEN upper(array_join(transform(sequence(1, length(shown)), i ->
    CASE WHEN substring(shown, i, 1) = ' ' THEN ' ' ELSE substring(surrogate, length(replace(substring(shown, 1, i), ' ', '')), 1) END), ''))
  WHEN kind IN ('phone', 'card', 'ssn') THEN array_join(transform(sequence(1, length(shown)), i ->
    CASE WHEN substring(shown, i, 1) RLIKE '[0-9]'
         THEN substring(surrogate, length({_digits('substring(shown, 1, i)')}), 1)
         ELSE substring(shown, i, 1) END), '')
  WHEN shown = upper(shown) AND shown <> lower(shown) THEN upper(surrogate)
  ELSE surrogate
END"""


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_replaced`` mentions added.

    All other columns and rows stay as they are (``n_chars``, if there, follows the new text);
    repeated rows get equal texts. A null text stays null with 0 mentions. An input column named ``n_replaced`` is replaced. Another
    ``key`` gives other surrogates; keep it secret, since it links them to the entities."""
    columns = [c for c in docs.columns if c.lower() != "n_replaced"]
    found = docs.select(*columns).withColumn("text", F.col("text").cast("string")).withColumn("mentions_", find_entities("text"))
    plain = found.filter("text is null or size(mentions_) = 0").select(*columns, F.lit(0).alias("n_replaced"))
    rich = found.filter("size(mentions_) > 0").withColumn("key_", F.sha2("text", 256))

    mentions = rich.select("key_", F.posexplode("mentions_").alias("place", "mention")).dropDuplicates(["key_", "place"])
    parts = mentions.select("key_", "place", F.posexplode(F.expr(PARTS)).alias("part", "it")).select("key_", "place", "part", "it.*").checkpoint()
    surrogates = assign_surrogates(parts.filter("kind is not null").select("kind", "entity").distinct(), key)
    shown = parts.join(surrogates, ["kind", "entity"], "left").select("key_", F.struct("place", "part", F.expr(SHOWN).alias("shown")).alias("it"))
    # as long as the text's own mentions, which are a part of one row
    written = shown.groupBy("key_").agg(F.array_sort(F.collect_list("it")).alias("parts_"))

    between = F.split("text", PATTERN, -1)
    mention = lambda i: F.array_join(F.transform(F.filter("parts_", lambda p: p["place"] == i), lambda p: p["shown"]), "")
    rest = F.transform(F.slice(between, 2, F.size("mentions_")), lambda between, i: F.concat(mention(i), between))
    text = F.concat(F.element_at(between, 1), F.array_join(rest, ""))
    done = rich.join(written, "key_").withColumn("text", text).withColumn("n_replaced", F.size("mentions_"))
    if "n_chars" in columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return plain.unionByName(done.select(*columns, "n_replaced"))
