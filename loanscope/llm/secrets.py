"""Find secrets in texts by fixed patterns and by inferred credential formats.

Credentials that the patterns find teach one probabilistic automaton per kind:
a prefix tree of the labelled strings whose states are merged where their
continuations are statistically compatible. One more automaton learns ordinary
long strings. Every candidate string is then scored by how much more likely a
credential format produces it than ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.staging import staged

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_LENGTH = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_LENGTH},}}")
SEPARATORS = "+/_.=-"
SYMBOLS = 66  # the candidates' characters and the end of a string

# Strings that an automaton learns from, and documents in which ordinary ones are looked for.
MAX_LABELLED = 2000
MAX_DOCUMENTS = 20_000
# Confidence with which two states must differ to stay apart.
ALPHA = 0.05
# Count that a character never seen at a state has there. Credentials keep strictly to
# their format; ordinary text holds anything.
UNSEEN, UNSEEN_PLAIN = 0.001, 1.0
# A candidate counts as a secret if a credential format is e^12 times as likely.
MIN_LOG_RATIO = 12.0


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and secret part of every pattern match, leftmost first per kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_candidates(text: str, spans: list[tuple[int, int, int, str]]
                     ) -> Iterator[tuple[int, str, bool]]:
    """Start and string of candidates outside all spans, and whether they are whole.

    Of a candidate that overlaps spans, each part between them is one if it is long
    enough without the character that separates it from a span.
    """
    at, done = 0, 0  # the next span, and the end of those before it
    for m in CANDIDATE.finditer(text):
        start, whole = m.start(), True
        while at < len(spans) and spans[at][0] < m.end():
            first, _, end, _ = spans[at]
            if end > m.start():
                if first > max(start, done):
                    yield from _part(text, max(start, done), first, m.start(), m.end())
                whole = False
            done = max(done, end)
            at += 1
        if done <= m.start() and whole:
            yield start, m[0], True
        elif done < m.end():
            yield from _part(text, max(start, done), m.end(), m.start(), m.end())


def _part(text: str, start: int, end: int, first: int, last: int) -> Iterator[tuple[int, str, bool]]:
    """The part from ``start`` to ``end`` of the candidate from ``first`` to ``last``."""
    start += start > first and text[start] in SEPARATORS
    end -= end < last and text[end - 1] in SEPARATORS
    if end - start >= MIN_LENGTH:
        yield start, text[start:end], False


class Automaton:
    """A deterministic probabilistic automaton inferred from example strings."""

    def __init__(self, strings: list[str], alpha: float = ALPHA, unseen: float = UNSEEN):
        self.next: dict[int, dict[str, int]] = defaultdict(dict)
        self.seen: dict[int, Counter] = defaultdict(Counter)  # by character; "" is the end
        size = 1
        for string in strings:
            state = 0
            for c in string:
                self.seen[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = size
                    size += 1
                state = self.next[state][c]
            self.seen[state][""] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        kept, front = [0], [(0, c) for c in sorted(self.next[0])]
        while front:
            parent, c = front.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            match = next((k for k in kept if self._compatible(k, state)), None)
            if match is None:
                kept.append(state)
                front += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][c] = match
                self._fold(match, state)
                front += [(k, x) for k in kept for x in sorted(self.next[k])
                          if self.next[k][x] not in kept and (k, x) not in front]
        self.log = {s: self._costs(self.seen[s], unseen) for s in kept}
        self.next = {s: self.next[s] for s in kept}

    @staticmethod
    def _costs(seen: Counter, unseen: float) -> dict[str | None, float]:
        total = math.log(sum(seen.values()) + unseen * SYMBOLS)
        return {c: math.log(n + unseen) - total for c, n in seen.items()} | {
            None: math.log(unseen) - total}

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no frequency of what follows ``a`` and ``b`` differs beyond chance."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            x, y = self.seen[a], self.seen[b]
            n, m = sum(x.values()), sum(y.values())
            if not n or not m:
                continue
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(x[c] / n - y[c] / m) > most for c in x.keys() | y.keys()):
                return False
            todo += [(self.next[a][c], s) for c, s in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.seen[a].update(self.seen[b])
            for c, s in list(self.next[b].items()):
                if c in self.next[a]:
                    todo.append((self.next[a][c], s))
                else:
                    self.next[a][c] = s

    def log_likelihood(self, string: str) -> float:
        """Log probability of ``string``; a step never seen costs its share and stays in place."""
        state, total = 0, 0.0
        for c in string:
            costs = self.log[state]
            total += costs.get(c, costs[None])
            state = self.next[state].get(c, state)
        return total + self.log[state].get("", self.log[state][None])


def learn_formats(docs: DataFrame, max_documents: int = MAX_DOCUMENTS,
                  max_labelled: int = MAX_LABELLED) -> dict[str, Automaton]:
    """Infer one automaton per kind of credential and one, ``plain``, of other strings.

    Credentials are looked for in all rows, ordinary strings in a random sample of about
    ``max_documents``. At most ``max_labelled`` distinct strings of each kind are used. A
    kind without examples has no automaton.
    """
    share = min(1.0, max_documents / max(1, docs.count()))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, sampled in zip(batch["text"], batch["sampled"]):
                spans = pattern_spans(text or "")
                found += [(KINDS[kind], secret) for _, kind, _, secret in spans]
                if sampled:  # what stands right beside a credential may well be another one
                    found += [("plain", s) for _, s, whole in other_candidates(text or "", spans)
                              if whole]
            yield pd.DataFrame(found, columns=["kind", "string"], dtype=str)

    labelled = staged(docs.select("text", (F.rand(1) < share).alias("sampled")).mapInPandas(
        examples, "kind string, string string").distinct(), "credentials")
    strings = defaultdict(list)
    for kind in (*KINDS[:3], "plain"):
        rows = (labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("string"))
                .limit(max_labelled).collect())
        strings[kind] = [r.string for r in rows]
    return {kind: Automaton(found, unseen=UNSEEN_PLAIN if kind == "plain" else UNSEEN)
            for kind, found in strings.items() if found}


def all_spans(text: str, formats: dict[str, Automaton]) -> list[tuple[int, int, int]]:
    """Start, kind and end of every pattern match and of every string in a credential's format."""
    spans = pattern_spans(text)
    found = [s[:3] for s in spans]
    plain = formats.get("plain")
    secret = [a for kind, a in formats.items() if kind != "plain"]
    if plain and secret:
        for start, string, _ in other_candidates(text, spans):
            least = plain.log_likelihood(string) + MIN_LOG_RATIO
            if least < 0 and any(a.log_likelihood(string) > least for a in secret):
                found.append((start, 3, start + len(string)))
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every row's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id`` and ``found``, an array of (``kind``, ``start``, ``end``) by start, in
    code points with the end exclusive; ``format`` marks strings that only their
    likelihood gives away. One row per input row; a null or empty text has none.
    Without any known credential in the table, only the patterns apply.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b}
                      for a, k, b in all_spans(t or "", formats.value)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, found array<struct<kind:string, start:int, end:int>>")


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, overlapping ones by one.

    All rows and columns stay, in their order; ``n_chars`` is set anew where present.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs))

    def masked(text: str | None) -> str | None:
        done, out = 0, []
        for start, _, end in all_spans(text or "", formats.value):
            if start >= done:
                out += [text[done:start], mask]
            done = max(done, end)
        return "".join([*out, text[done:]]) if out else text

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=batch["text"].map(masked, na_action="ignore"))

    clean = docs.mapInPandas(rows, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
