"""Reference SQL of the jobs, for DuckDB over the same Parquet tables.

Each ``<job>.sql`` states what one job returns, in plain SQL over views named
like the tables (match_results, team_aliases, competitions, crest_files,
match_feed_lines).  Files that build on the current matches start with the line
``-- with prelude`` and may go on with extra common table expressions (a
leading comma); they are appended to ``_prelude.sql``, which defines ``current`` (latest version per match),
``alias`` (one target per alias), ``cm`` (current matches with clean team
names) and ``tm`` (the team-match view).  ``{WS}`` stands for the string of
all Unicode white space characters.
"""

from __future__ import annotations

from importlib import resources

from matchlens.functions.text import UNICODE_WHITESPACE

WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


PRELUDE_MARK = "-- with prelude\n"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The full DuckDB query text stating the result of job ``name``."""
    body = _read(name)
    if body.startswith(PRELUDE_MARK):
        body = _read("_prelude") + body[len(PRELUDE_MARK) :]
    return body.replace("{WS}", f"({WHITESPACE_SQL})")
