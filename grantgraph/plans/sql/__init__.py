"""DuckDB SQL that states what each query returns, over the tables registered as views.

The files here are tests of the Spark jobs, not part of them: ``tests/`` runs each file
in DuckDB over the same Parquet tables and compares the rows with the Spark result.
``{{clean_rows}}`` expands to the shared clean-patent rule and ``{{stop_words}}`` to the
stop-word list as a SQL list literal.
"""

from __future__ import annotations

from pathlib import Path

from grantgraph.functions.text import ENGLISH_STOP_WORDS

_HERE = Path(__file__).parent


def _stop_words_literal() -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"[{quoted}]"


def read_sql(name: str) -> str:
    """The expanded SQL text of one statement file."""
    return expand_sql((_HERE / f"{name}.sql").read_text())


def expand_sql(text: str) -> str:
    """Expand the shared placeholders in a SQL text."""
    if "{{clean_rows}}" in text:
        text = text.replace("{{clean_rows}}", (_HERE / "clean_rows.sql").read_text().strip())
    if "{{stop_words}}" in text:
        text = text.replace("{{stop_words}}", _stop_words_literal())
    return text


def result_sql() -> dict[str, str]:
    """Every query name with a SQL file, mapped to its expanded SQL."""
    return {
        p.stem: read_sql(p.stem)
        for p in sorted(_HERE.glob("*.sql"))
        if p.stem != "clean_rows"
    }
