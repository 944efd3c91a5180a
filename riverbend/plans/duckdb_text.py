"""DuckDB spellings of the tokenizer, used by the reference SQL of the text jobs.

DuckDB's ``lower`` uses the simple Unicode case mapping, while the jobs lowercase with the
full mapping. The two differ in exactly two places, which the fragment spells out:
U+0130 lowercases to ``i`` followed by U+0307, and a capital sigma at the end of a word
lowercases to the final form U+03C2, so it is rewritten before ``lower``. "End of a word" follows the Unicode rule: a cased
letter before it and none after it, skipping case-ignorable characters.
"""

from __future__ import annotations

# Unicode classes used by the final-sigma rule (as RE2 character classes).
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}:"

# Pieces of a text: maximal runs of characters other than the six delimiters.
PIECES = "regexp_extract_all({text}, '[^,!'' .;]+')"


def word_of(piece: str) -> str:
    """DuckDB expression: the normalized word of a raw piece expression."""
    trimmed = f"regexp_replace({piece}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    dotted_i = f"replace({trimmed}, chr(304), 'i' || chr(775))"
    final_sigma = (
        f"([{_CASED}][{_IGNORABLE}]*)\u03a3([{_IGNORABLE}]*)([^{_CASED}{_IGNORABLE}]|$)"
    )
    return f"lower(regexp_replace({dotted_i}, '{final_sigma}', '\\1\u03c2\\2\\3', 'g'))"


def pieces_of(text: str) -> str:
    """DuckDB expression: the list of raw pieces of a text expression."""
    return PIECES.format(text=text)


# One row per token occurrence of text_lines: line_id, source, event_ts, pos (1-based), word.
TEXT_LINE_TOKENS = f"""
SELECT line_id, source, event_ts, ingest_ts, pos, {word_of('piece')} AS word
FROM (
  SELECT line_id, source, event_ts, ingest_ts,
         unnest({pieces_of('words')}) AS piece,
         generate_subscripts({pieces_of('words')}, 1) AS pos
  FROM text_lines
)
"""

# One row per kept record of the word files: file_id, rec_no, words.
WORD_FILE_RECORDS = """
SELECT file_id, rec_no, rec AS words
FROM (
  SELECT file_id, unnest(string_split(body, '$')) AS rec,
         generate_subscripts(string_split(body, '$'), 1) AS rec_no
  FROM word_files
)
WHERE rec_no > 1 AND NOT starts_with(rec, '%') AND rec <> '' AND strpos(rec, '#') = 0
"""

# One row per token occurrence of the kept word-file records: file_id, rec_no, pos, word.
WORD_FILE_TOKENS = f"""
SELECT file_id, rec_no, pos, {word_of('piece')} AS word
FROM (
  SELECT file_id, rec_no, unnest({pieces_of('words')}) AS piece,
         generate_subscripts({pieces_of('words')}, 1) AS pos
  FROM ({WORD_FILE_RECORDS})
)
"""
