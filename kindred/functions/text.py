"""Text column expressions: tag removal, ticket and query text, prompts and default summaries.

All of them are built-in Spark expressions, so they run inside whole-stage code generation on the
executors and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup removal: delete every '<', one or more non-'>' characters, '>' run.  The character class
# also matches newlines, so a tag broken over lines is removed whole.  Entities, script and style
# text and white space are left as they are; NULL stays NULL.
TAG_PATTERN = "<[^>]+>"

# A sentence of the offline summariser: a non-space character, then the shortest run of non-newline
# characters up to sentence punctuation (followed by spaces or tabs, a newline or the end of the
# text), CJK full-width punctuation, a newline or the end of the text.  "$" of the usual notation
# means the end of the text; Java's "$" also matches before a final line break, so "\z" is written.
SENTENCE_PATTERN = r"\S[^\n]*?(?:[.!?]+(?:[ \t]+|\n|\z)|[。！？]+|\n|\z)"

# Sentences kept by the offline summariser.
SUMMARY_SENTENCES = 5

# Default summarisation instruction: a technical summary of at most five sentences.
SUMMARY_INSTRUCTION = (
    "Summarise the following technical question in at most five short sentences. "
    "Keep product names, versions, error messages and the steps already tried. Question: "
)

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(body: Column | str) -> Column:
    """Delete every markup tag run from ``body``; nothing else changes."""
    return F.regexp_replace(_col(body), TAG_PATTERN, "")


def ticket_content(title: Column | str, clean_body: Column | str) -> Column:
    """Title, one space, cleaned body; NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(title), F.lit(" "), _col(clean_body))


def query_text(title: Column | str, description: Column | str) -> Column:
    """Search text: title, one space, description; a missing side counts as empty text."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(description), F.lit("")))


def summary_prompt(
    title: Column | str,
    clean_body: Column | str,
    instruction: str = SUMMARY_INSTRUCTION,
    separator: str = " ",
) -> Column:
    """Prompt for a text model: instruction, title, separator, cleaned body; NULL if a part is NULL."""
    return F.concat(F.lit(instruction), _col(title), F.lit(separator), _col(clean_body))


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode white space, not only blanks)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def sentences(text: Column | str) -> Column:
    """The successive sentences of ``text`` as an array, each trimmed of surrounding white space."""
    found = F.regexp_extract_all(_col(text), F.lit(SENTENCE_PATTERN), 0)
    return F.transform(found, trim_space)


def lead_sentences(text: Column | str, n: int = SUMMARY_SENTENCES) -> Column:
    """Offline summary: the first ``n`` sentences joined by single spaces; '' with none; NULL for NULL."""
    return F.array_join(F.slice(sentences(text), 1, n), " ")


def normalise_key(text: Column | str) -> Column:
    """Grouping key for repeated text: lower-cased, trimmed, white-space runs collapsed to one space."""
    return F.regexp_replace(trim_space(F.lower(_col(text))), _SPACE_RUN, " ")
