WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
)
SELECT dispatch_id,
       coalesce(notes IS NOT NULL AND trim(notes, ws.w) = '', false) AS notes_exact,
       coalesce(notes IS NULL OR trim(notes, ws.w) = '', false) AS notes_null_aware,
       coalesce(legacy_ref IS NOT NULL AND trim(legacy_ref, ws.w) = '', false) AS legacy_exact,
       coalesce(legacy_ref IS NULL OR trim(legacy_ref, ws.w) = '', false) AS legacy_null_aware
FROM dispatch_log, ws
