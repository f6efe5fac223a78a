"""Find credentials in texts: a trigram index names the texts that a rule could match, and only those are searched."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.llm.flat_text import LOWER, slices
from matchlens.session import ship_code

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the group that must have ``shortest`` characters for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if m.end(self.group) - m.start(self.group) >= self.shortest]


#: The first three always apply; the others know the fixed parts of common tokens.
RULES = [
    Rule("assign", r"""((?ia:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
BASE = 3


def _strings(items) -> set[str] | None:
    """All strings in lower case that parsed items can match, or None if they are many."""
    found = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            new = {chr(arg).lower()}
        elif name == "IN" and all(str(k) in ("LITERAL", "RANGE") for k, _ in arg):
            new = {chr(c).lower() for k, v in arg for c in (range(v[0], v[1] + 1) if str(k) == "RANGE" else [v])}
        elif name == "SUBPATTERN":
            new = _strings(arg[-1])
        elif name == "BRANCH":
            parts = [_strings(x) for x in arg[1]]
            new = None if None in parts else set().union(*parts)
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and arg[1] == 1:
            new = _strings(arg[2])
            new = new and new | ({""} if arg[0] == 0 else set())
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            new = {""}
        else:
            new = None
        if new is None or len(new) * len(found) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, new)}
    return found


def trigram_query(items) -> list[list[set[bytes]]]:
    """What texts must hold for parsed items to match: an AND over ORs over sets of trigrams that go together."""
    clauses, run = [], []

    def close() -> None:
        whole = _strings(run) or set()
        options = [{x.encode()[k : k + 3] for k in range(len(x.encode()) - 2)} for x in whole]
        if options and all(options):
            clauses.append(options)
        run.clear()

    for item in items:
        if _strings([*run, item]) is not None:
            run.append(item)
            continue
        close()
        if _strings([item]) is not None:
            run.append(item)
        elif str(item[0]) == "SUBPATTERN":
            clauses += trigram_query(item[1][-1])
        elif str(item[0]) in ("MAX_REPEAT", "MIN_REPEAT") and item[1][0] > 0:
            clauses += trigram_query(item[1][2])
    close()
    return clauses


class TrigramIndex:
    """For the trigrams that the rules ask for, the rows that hold them, in lower case."""

    def __init__(self, rules: list[Rule]):
        self.queries = [trigram_query(re._parser.parse(rule.pattern)) for rule in rules]
        wanted = {int.from_bytes(t, "big") for query in self.queries for clause in query for option in clause for t in option}
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[list(wanted)] = True

    def candidates(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The rows that each rule may match; all rows for a rule without a trigram that it must hold."""
        low = LOWER[data].astype(np.uint32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        at = np.flatnonzero(self.wanted[codes])
        pairs = np.unique(codes[at].astype(np.int64) << 32 | np.searchsorted(bounds, at, "right") - 1)
        postings = lambda t: pairs[slice(*np.searchsorted(pairs, [(n := int.from_bytes(t, "big")) << 32, (n + 1) << 32]))] & 0xFFFFFFFF
        out = []
        for query in self.queries:
            rows = np.arange(len(bounds) - 1)
            for clause in query:
                either = [np.zeros(0, np.int64)]
                for option in clause:
                    both = rows
                    for trigram in option:
                        both = np.intersect1d(both, postings(trigram), assume_unique=True)
                    either.append(both)
                rows = np.unique(np.concatenate(either))
            out.append(rows)
        return out


def _found(rules: list[Rule], index: TrigramIndex, rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """For each row its (start, rule number, end), sorted."""
    spans: list[list] = [[] for _ in range(rows.num_rows)]
    texts: dict[int, str] = {}
    content = data.tobytes()
    for k, candidates in enumerate(index.candidates(data, bounds)):
        for row in candidates.tolist():
            if row not in texts:
                texts[row] = content[bounds[row] : bounds[row + 1]].decode()
            spans[row] += [(a, k, b) for a, b in rules[k].spans(texts[row])]
    return [sorted(x) for x in spans]


def scan_secrets(docs: DataFrame, rules: list[Rule] = RULES, base: int = BASE) -> DataFrame:
    """Find secrets in every text, a null counting as empty.

    Columns: doc_id; n_KIND for each of the first ``base`` rules; base_sha256, a digest of their spans; and spans,
    those of all rules as ``kind:start:end`` in code points, by start and then in the order of the rules.
    """
    ship_code(docs.sparkSession)
    named = [f"n_{rule.kind}" for rule in rules[:base]]

    def work(batches):
        index = TrigramIndex(rules)
        for rows, data, bounds in slices(batches):
            found = _found(rules, index, rows, data, bounds)
            joined = lambda spans: ",".join(f"{rules[k].kind}:{a}:{b}" for a, k, b in spans)
            counts = [pa.array([sum(k == n for _, k, _ in x) for x in found], pa.int64()) for n in range(base)]
            digests = [hashlib.sha256(joined([y for y in x if y[1] < base]).encode()).hexdigest() for x in found]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *counts, pa.array(digests), pa.array(map(joined, found), pa.string())], ["doc_id", *named, "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id long, {', '.join(f'{x} long' for x in named)}, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, rules: list[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """The same rows with every found span of ``text`` replaced by ``mark``; a null text stays null."""
    ship_code(docs.sparkSession)

    def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, done = [], 0
        for a, _, b in spans:
            if a >= done:
                out += [text[done:a], mark]
            done = max(done, b)
        return "".join([*out, text[done:]])

    def work(batches):
        index = TrigramIndex(rules)
        for rows, data, bounds in slices(batches):
            texts = rows.column("text").to_pylist()
            texts = [redacted(t, spans) if spans else t for t, spans in zip(texts, _found(rules, index, rows, data, bounds))]
            yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(work, docs.schema)
