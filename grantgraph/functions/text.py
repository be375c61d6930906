"""Text expressions: full text, tokens, stop-word removal, bracketed word lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark MLlib's default English stop-word list (StopWordsRemover, "english"), 181 words in
# the order Spark ships them. Patent text is filtered with exactly this list.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_text(title: str | Column = "title", abstract: str | Column = "abstract") -> Column:
    """Title, one space, abstract; NULL if either is NULL."""
    return F.concat(_col(title), F.lit(" "), _col(abstract))


def tokenize(text: str | Column) -> Column:
    """Lower-case, then keep the maximal runs of ASCII letters, in order, repeats kept.

    Equivalent to a regex tokenizer that splits on ``[^A-Za-z]+`` after lower-casing:
    'naïve' gives ['na', 've'] and '3D' gives ['d']. Runs in the JVM (no Python UDF).
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z]+"), 0)


def remove_stop_words(words: str | Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from an array of words, keeping order and repeats."""
    stops = list(stop_words)
    return F.filter(_col(words), lambda w: ~w.isin(stops))


def content_words(
    title: str | Column = "title", abstract: str | Column = "abstract"
) -> Column:
    """Words of title and abstract without English stop words."""
    return remove_stop_words(tokenize(full_text(title, abstract)))


def array_to_string(arr: str | Column) -> Column:
    """Render an array as '[a b c]': '[]' when empty, 'None' for a NULL element, NULL for NULL."""
    c = _col(arr)
    return F.concat(F.lit("["), F.array_join(c.cast("array<string>"), " ", "None"), F.lit("]"))
