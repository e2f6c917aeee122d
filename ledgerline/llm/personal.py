"""Personal data in texts: fixed patterns, and a model that adds what they miss.

Patterns find e-mail and IP addresses, card and phone numbers in their usual
form.  They are also the examples of a skip-chain conditional random field over
the tokens that hold a digit or an `@`.  Neighbouring tokens are linked, and so is
every token with the last one before it that is the same but for its punctuation,
however far away.  Messages passed along both kinds of links make labels agree
within a number and across the whole document.  Tokens of a kind that no pattern
has covered become further spans.

Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

KINDS = ("email", "ip", "card", "phone")
# What ends an address before its `@`, and what follows it.
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@][^ \t-\r]*+")
OUTER = re.compile(r"[0-9A-Za-z+(](?:.*[0-9A-Za-z])?", re.S)

# The model learns from so many documents with examples, and as many others, chosen by hash.
FITTED_DOCUMENTS = 2_000
# Documents with more tokens than this are not used for learning; spans are found in all.
FITTED_TOKENS = 2_000
FITTING_STEPS = 150
ROUNDS = 10

# How many digits a span of each kind can have.
DIGITS = ((0, 64), (4, 12), (13, 19), (7, 15))

TOKENS = "array<struct<start:int,end:int,digits:int,features:int,before:boolean,link:int>>"
SPANS = "array<struct<kind:int,start:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(2 * d - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses; each `@` is looked at once, so that a long word costs no more than its length."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        after = domain.end() if domain else at + 1
        if domain:
            found.append((start, after))
        at = text.find("@", after)
    return found


def patterns(text: str) -> tuple[list[tuple[int, int, int]], bool]:
    """(kind, start, end) of everything in its usual form, and whether dropped rows of digits may hide more."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    hidden = False
    for m in DOTTED.finditer(text):
        parts = m[0].split(".")
        start = m.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in parts[i:i + 4]):
                found.append((1, start, end))
            start = end + 1
    for m in GROUPED.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) < 20 and passes_luhn(digits):
            found.append((2, *m.span()))
        else:
            hidden |= len(digits) < len(m[0])
    for m in DIALLED.finditer(text) if "+" in text else ():
        n = sum(c.isdigit() for c in m[0])
        if 8 <= n <= 15:
            found.append((3, *m.span()))
        hidden |= n > 15
    return sorted(found), hidden


# Properties of a token, each a bit of its features.
FEATURES = ("any", "address", "at", "plus", "bracket", "quad", "dotted", "hyphen", "letters", "luhn", "digits only",
            "no neighbour before", "no neighbour after", "1 or 2 digits", "3", "4 to 6", "7", "8 to 11", "12 to 15",
            "16 to 19", "more")
DIGIT_COUNTS = (2, 3, 6, 7, 11, 15, 19)


def features(core: str) -> int:
    """The properties of a token without its outer punctuation, except those of its neighbours."""
    digits = "".join(c for c in core if "0" <= c <= "9")
    local, at, domain = core.partition("@")
    quad = core.split(".")
    holds = (True, bool(at and local and "." in domain), bool(at), core[:1] == "+", core[:1] == "(",
             len(quad) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in quad),
             "." in core and not at, "-" in core and not at, any(c.isalpha() for c in core),
             16 <= len(digits) <= 19 and passes_luhn(digits), digits == core)
    bits = sum(1 << i for i, x in enumerate(holds) if x)
    return bits | 1 << 13 + sum(len(digits) > n for n in DIGIT_COUNTS) if digits else bits


def tokens(text: str) -> list[list]:
    """[start, end, digits, features, whether the token before is a neighbour, place of the last similar one or -1].

    Tokens without a digit or an `@` cannot be personal data here and are left out.
    """
    flat = re.sub("[\t-\r]", " ", text)
    out: list[list] = []
    seen: dict[str, int] = {}
    after = 0
    for m in MARKED.finditer(text):
        start = flat.rfind(" ", after, m.start()) + 1 or after
        core = OUTER.search(text, start, m.end())
        near = bool(out) and start == after + 1 and text[after] == " "
        after = m.end()
        if not core:
            continue
        digits = "".join(c for c in core[0] if "0" <= c <= "9")
        key = digits if len(digits) > 3 and "@" not in core[0] else core[0].lower()
        if near:
            out[-1][3] &= ~(1 << 12)
        out.append([*core.span(), len(digits), features(core[0]) | (not near) << 11 | 1 << 12, near, seen.get(key, -1)])
        seen[key] = len(out) - 1
    return out


class Field:
    """A skip-chain conditional random field; label 0 is no personal data, the others are KINDS."""

    def __init__(self):
        n = len(KINDS) + 1
        self.weights = {"token": np.zeros((len(FEATURES), n)), "chain": np.zeros((n, n)), "skip": np.zeros(n)}

    @staticmethod
    def _sum(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(at, column, n) for column in values.T])

    def infer(self, has: np.ndarray, chain: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, ...]:
        """Label probabilities of each token and of each pair linked in the chain, and how likely skip pairs agree.

        `has` holds the tokens' features; `chain` and `skip` hold pairs of places.  Messages
        are passed a fixed number of times, so a document's result doesn't depend on others.
        """
        n, own = len(has), has @ self.weights["token"]
        pairs = np.vstack([chain, skip])
        factors = np.stack([np.exp(self.weights["chain"]), np.exp(np.diag(self.weights["skip"]))])
        kind = np.repeat([0, 1], [len(chain), len(skip)])
        there, back = np.zeros((2, len(pairs), own.shape[1]))  # ln of the messages along and against each link
        for _ in range(ROUNDS + 1):
            belief = own + self._sum(there, pairs[:, 1], n) + self._sum(back, pairs[:, 0], n)
            left = self._scaled(belief[pairs[:, 0]] - back)
            right = self._scaled(belief[pairs[:, 1]] - there)
            there = np.log(self._scaled(np.log(np.where(kind[:, None] == 0, left @ factors[0], left @ factors[1]))))
            back = np.log(self._scaled(np.log(np.where(kind[:, None] == 0, right @ factors[0].T, right @ factors[1]))))
        both = left[:, :, None] * factors[kind] * right[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        return self._scaled(belief), both[kind == 0], np.einsum("ijj->ij", both[kind == 1])

    @staticmethod
    def _scaled(logs: np.ndarray) -> np.ndarray:
        p = np.exp(logs - logs.max(axis=1, keepdims=True)) + 1e-30
        return p / p.sum(axis=1, keepdims=True)

    def fit(self, has: np.ndarray, chain: np.ndarray, skip: np.ndarray, labels: np.ndarray) -> "Field":
        """Weights of the highest regularised likelihood, by steps that adapt to each weight's gradient."""
        one = np.eye(len(KINDS) + 1)
        seen = {"token": has.T @ one[labels], "chain": one[labels[chain[:, 0]]].T @ one[labels[chain[:, 1]]],
                "skip": (one[labels[skip[:, 0]]] * one[labels[skip[:, 1]]]).sum(axis=0)}
        size = {k: np.full(w.shape, 0.1) for k, w in self.weights.items()}
        last = {k: np.zeros(w.shape) for k, w in self.weights.items()}
        for _ in range(FITTING_STEPS):
            single, both, agree = self.infer(has, chain, skip)
            expected = {"token": has.T @ single, "chain": both.sum(axis=0), "skip": agree.sum(axis=0)}
            for k, w in self.weights.items():
                slope = seen[k] - expected[k] - w
                turned = np.sign(slope) * np.sign(last[k])
                size[k] = np.clip(size[k] * np.where(turned > 0, 1.2, np.where(turned < 0, 0.5, 1.0)), 1e-6, 0.5)
                w += np.sign(slope) * size[k]
                last[k] = slope
        return self


def graph(batch: pa.StructArray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and both kinds of links of the tokens of several documents, one after another."""
    bits = batch.field("features").to_numpy()
    has = (bits[:, None] >> np.arange(len(FEATURES)) & 1).astype(float)
    at = np.arange(len(bits))
    near = at[batch.field("before").to_numpy(zero_copy_only=False)]
    link = batch.field("link").to_numpy()
    first = np.repeat(offsets[:-1], np.diff(offsets))
    linked = at[link >= 0]
    return has, np.column_stack([near - 1, near]), np.column_stack([(first + link)[linked], linked])


def covered(spans: list[dict], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The kind (from 1) of the span that each token overlaps, 0 if none; tokens are in order."""
    kinds = np.zeros(len(starts), np.int64)
    for s in spans:
        kinds[np.searchsorted(ends, s["start"], "right"):np.searchsorted(starts, s["end"])] = s["kind"] + 1
    return kinds


def scan(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(id, base, hidden, tokens): the patterns' spans and the model's tokens of every text."""

    def run(batch: pa.RecordBatch) -> dict:
        found = [(*patterns(x), tokens(x)) for x in batch.column(1).to_pylist()]
        names = ("start", "end", "digits", "features", "before", "link")
        return {"id": batch.column(0),
                "base": pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f[0]] for f in found],
                                 pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))),
                "hidden": pa.array([f[1] for f in found]),
                "tokens": pa.array([[dict(zip(names, t)) for t in f[2]] for f in found], pa.list_(pa.struct(
                    [(n, pa.bool_() if n == "before" else pa.int32()) for n in names])))}

    kind = docs.schema[id_column].dataType.simpleString()
    return common.map_batches(docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit(""))), run,
                              f"id {kind}, base {SPANS}, hidden boolean, tokens {TOKENS}")


def learn(scanned: DataFrame) -> Field | None:
    """The model fitted to a bounded sample of scanned documents; None if there are no examples."""
    usable = scanned.filter(~F.col("hidden") & F.size("tokens").between(1, FITTED_TOKENS)).select("base", "tokens")
    order = F.xxhash64("base", "tokens")
    chosen = [usable.filter(kind).orderBy(order).limit(FITTED_DOCUMENTS).toArrow().combine_chunks()
              for kind in (F.size("base") > 0, F.size("base") == 0)]
    if not chosen[0].num_rows:
        return None
    rows = pa.concat_tables(chosen).combine_chunks()
    found = rows["tokens"].combine_chunks()
    sizes = [len(t) for t in found]
    offsets = np.cumsum([0, *sizes])
    flat = found.flatten()
    starts, ends = flat.field("start").to_numpy(), flat.field("end").to_numpy()
    labels = np.concatenate([covered(spans, starts[a:b], ends[a:b])
                             for spans, (a, b) in zip(rows["base"].to_pylist(), pairwise(offsets))])
    return Field().fit(*graph(flat, offsets), labels)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, base, added) for every row: spans (kind, start, end) of the patterns, and those that the model adds.

    Kinds are places in KINDS; spans are sorted.  A null or empty text has none.
    Every row gets its own result, so repeated rows have equal ones.  Without
    any example in its usual form, the model has nothing to learn and adds nothing.
    """
    scanned = common.materialise(scan(docs, id_column, text), "scanned-texts")
    model = learn(scanned)

    def run(batch: pa.RecordBatch) -> dict:
        added: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        flat = batch.column("tokens").flatten()
        if model and len(flat):
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in batch.column("tokens")])])
            has, *links = graph(flat, offsets)
            labels = model.infer(has, *links)[0].argmax(axis=1)
            starts, ends, digits = (flat.field(f).to_numpy() for f in ("start", "end", "digits"))
            near = flat.field("before").to_numpy(zero_copy_only=False)
            plus, whole = (has[:, FEATURES.index(f)] > 0 for f in ("plus", "luhn"))
            for doc in np.unique(np.searchsorted(offsets, np.flatnonzero(labels), "right") - 1).tolist():
                a, b = offsets[doc], offsets[doc + 1]
                own = np.where(covered(batch.column("base")[doc].as_py(), starts[a:b], ends[a:b]) > 0, 0, labels[a:b])
                # A number goes on over neighbours of its kind until it is whole or another one begins.
                goes_on = np.zeros(b - a, bool)
                goes_on[1:] = ((own[1:] == own[:-1]) & (own[1:] > 2) & near[a + 1:b] & ~plus[a + 1:b] & ~whole[a + 1:b]
                               & ~whole[a:b - 1])
                firsts = np.flatnonzero(~goes_on)
                lasts = np.append(firsts[1:], b - a) - 1
                sizes = np.add.reduceat(digits[a:b], firsts)
                added[doc] = [{"kind": kind - 1, "start": start, "end": end} for kind, start, end, n in zip(
                    own[firsts].tolist(), starts[a + firsts].tolist(), ends[a + lasts].tolist(), sizes.tolist())
                    if kind and DIGITS[kind - 1][0] <= n <= DIGITS[kind - 1][1]]
        return {"id": batch.column("id"), "base": batch.column("base"),
                "added": pa.array(added, batch.schema.field("base").type)}

    kind = scanned.schema["id"].dataType.simpleString()
    found = common.map_batches(scanned.select("id", "base", "tokens"), run, f"id {kind}, base {SPANS}, added {SPANS}")
    return found.select("id", "base", F.array_sort("added").alias("added"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.lit(list(KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' spans, and all spans."""
    found = find_personal_data(common.documents(spark, base_dir))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written(F.col("base")).cast("binary"), 256)
                        .alias("base_sha256"), written(F.array_sort(F.concat("base", "added"))).alias("spans"))
