"""Column expressions that turn raw text into kept words.

Two tokenizers ("dialects") are supported, because line files and uploaded
objects were historically cleaned with slightly different rules:

* ``ascii``: split on runs of space, tab, LF, CR and form feed, delete every
  character that is not an ASCII letter, lowercase.  Any other character
  (no-break space, vertical tab, accents, digits) is deleted, not split on.
* ``unicode``: lowercase with full Unicode case mapping first, split on runs of
  Unicode white space (the class below, equal to Python's ``str.isspace``),
  then delete all but ``a``-``z``.  The Kelvin sign therefore becomes ``k`` and
  a dotted capital I becomes ``i``.

Both drop empty tokens and the stop words below.  Everything here is a plain
Spark expression: the regexes run inside whole-stage code generation and the
stop-word test becomes a hashed ``InSet``.  Cleaning is done once per text,
not once per token: deleting non-letters while keeping the separators, then
splitting, gives the same tokens as splitting first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words, already normalised (apostrophes deleted, lowercase): 172 words.
STOP_WORDS: tuple[str, ...] = tuple(
    """
a about above after again against all am an and any are arent as at be because been before being
below between both but by cannot cant could couldnt did didnt do does doesnt doing dont down
during each few for from further had hadnt has hasnt have havent having he hed hell her here
heres hers herself hes him himself his how hows i id if ill im in into is isnt it its itself ive
lets me more most mustnt my myself no nor not of off on once only or other ought our ours
ourselves out over own same shant she shed shell shes should shouldnt so some such than that
thats the their theirs them themselves then there theres these they theyd theyll theyre theyve
this those through to too under until up very was wasnt we wed well were werent weve what whats
when whens where wheres which while who whom whos why whys with wont would wouldnt you youd
youll your youre yours yourself yourselves youve
""".split()
)

# Separators of the ascii dialect: space, tab, LF, CR, form feed.
ASCII_SPACE = " \\t\\n\\r\\f"
# Separators of the unicode dialect: every character for which Python's
# str.isspace() is true.
UNICODE_SPACE = (
    "\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)

DIALECTS = ("ascii", "unicode")


def _check(dialect: str) -> None:
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; use one of {DIALECTS}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_class(dialect: str = "ascii") -> str:
    """The regex character class (without brackets) of token separators."""
    _check(dialect)
    return ASCII_SPACE if dialect == "ascii" else UNICODE_SPACE


def normalize_text(text: Column | str, dialect: str = "ascii") -> Column:
    """Lowercase ``text`` and delete every non-letter, keeping separators.

    The result holds only ``a``-``z`` and separator characters, so splitting
    it on separators yields the normalised tokens of the dialect.
    """
    sep = space_class(dialect)
    t = _col(text)
    if dialect == "ascii":
        return F.lower(F.regexp_replace(t, f"[^A-Za-z{sep}]", ""))
    return F.regexp_replace(F.lower(t), f"[^a-z{sep}]", "")


def tokenize(text: Column | str, dialect: str = "ascii") -> Column:
    """Split raw text on runs of separators; pieces are not normalised.

    Empty pieces (from leading or trailing separators) are kept so that the
    caller decides how to treat them; null text gives null.
    """
    return F.split(_col(text), f"[{space_class(dialect)}]+")


def raw_pieces(text: Column | str, dialect: str = "ascii") -> Column:
    """Non-empty pieces of text split on separators, not normalised."""
    return F.filter(tokenize(text, dialect), lambda w: w != "")


def is_kept(word: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """True for a normalised token that is neither empty nor a stop word."""
    return (word != "") & ~word.isin(list(stop_words))


def kept_tokens(
    text: Column | str,
    dialect: str = "ascii",
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> Column:
    """Array of kept, normalised tokens in text order, repeats kept.

    Null text gives an empty array, so that a missing text simply has no
    words.
    """
    parts = F.split(normalize_text(text, dialect), f"[{space_class(dialect)}]+")
    kept = F.filter(parts, lambda w: is_kept(w, stop_words))
    return F.coalesce(kept, F.array().cast("array<string>"))


def clean_text(
    text: Column | str,
    dialect: str = "unicode",
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> Column:
    """Kept tokens joined by single spaces; no tokens gives ``""``."""
    return F.array_join(kept_tokens(text, dialect, stop_words), " ")


def exploded_words(
    text: Column | str,
    dialect: str = "ascii",
) -> Column:
    """One normalised token per row (empty tokens and stop words included).

    Use as ``df.select(exploded_words(...).alias("word")).where(is_kept(...))``:
    exploding first and filtering afterwards lets Spark turn the stop-word
    test into a hashed set lookup on each row.
    """
    return F.explode(F.split(normalize_text(text, dialect), f"[{space_class(dialect)}]+"))
