"""Text probability under a subword lattice model.

The pieces of an existing subword vocabulary get unigram weights from training
words.  A word's probability is the sum over all ways to spell it with pieces,
found by a forward recursion over its characters in log space.  A word seen in
training can also be taken whole, with its discounted frequency; the spellings
share what the discount leaves.  In the same way a sentence seen in training can
be taken whole or word by word.  A text's probability is the product of its
sentences' and of its end.

Each distinct word and each recurring sentence is counted and scored once for
the whole corpus.  The frequent ones, a table of bounded size, go to every task;
the rest, which no single key dominates, are joined to the documents.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from hashlib import md5
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
# A sentence ends after a word that ends in one of these marks, or after so many words.
SENTENCE_ENDS = b".", b"!", b"?"
SENTENCE_WORDS = 32
# Bounds the table of frequent words and sentences: 100,000 keys of up to 64 characters.
FREQUENT_TERMS = 100_000
FREQUENT_TERM_CHARS = 64
# The pieces' weights are fitted to all distinct training words in so many rounds.
FITTING_ROUNDS = 5
# A task hands its counts on when it has seen so many different words and sentences.
TERMS_IN_TASK = 300_000
LN10 = math.log(10)
# What is summed over a text's terms; `single` counts in held-out texts only.
SUMMED = ("known", "base", "spelled", "single")


def words_of(text: str) -> list[str]:
    """Words between white space (blank, tab to carriage return) of a text, A-Z lower-cased."""
    return [w.decode() for w in text.encode("utf-8", "replace").lower().split()]


def sentences_of(words: list[bytes]) -> list[bytes]:
    """Sentences of a text's words, each with a blank before every word, so that none equals a word."""
    text = b" " + b" ".join(words)
    for end in SENTENCE_ENDS:
        text = text.replace(end + b" ", end + b"\n ")
    found = []
    for sentence in text.split(b"\n") if words else []:
        if len(sentence) > 2 * SENTENCE_WORDS and sentence.count(b" ") > SENTENCE_WORDS:
            own = sentence.split()
            found += [b" " + b" ".join(own[i:i + SENTENCE_WORDS]) for i in range(0, len(own), SENTENCE_WORDS)]
        else:
            found.append(sentence)
    return found


def term_counts(docs: DataFrame) -> DataFrame:
    """(term, n, n_train) for the words and sentences of the whole texts of (text, train) rows."""

    def run(batches):
        counts: tuple[Counter, Counter] = Counter(), Counter()

        def handed_on():
            for train, c in enumerate(counts):
                n = pa.array(list(c.values()), pa.int64())
                yield pa.RecordBatch.from_pydict({"term": pa.array(list(c), pa.binary()).cast(pa.string()), "n": n,
                                                  "n_train": n if train else pa.array(np.zeros(len(n), np.int64))})
                c.clear()

        for batch in batches:
            for text, train in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.lower().split()
                counts[train].update(words)
                counts[train].update(sentences_of(words))
                if len(counts[0]) + len(counts[1]) > TERMS_IN_TASK:
                    yield from handed_on()
        yield from handed_on()

    return (docs.select(common.utf8("text"), "train").mapInArrow(run, "term string, n long, n_train long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train")))


class Lattice:
    """Spells words with the pieces of a vocabulary; `weights` has ln P of each piece, uniform if not given."""

    def __init__(self, model: bytes, weights: np.ndarray | None = None):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = vocabulary.get_piece_size()
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        for i in range(self.size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not vocabulary.is_control(i) and not vocabulary.is_unknown(i):
                self.ids[piece] = i
        # A tree of the pieces' beginnings: a node and the next character lead to a node, which may end a piece.
        nodes, steps = {"": 0}, []
        for piece in self.ids:
            for k in range(1, len(piece) + 1):
                if piece[:k] not in nodes:
                    nodes[piece[:k]] = len(nodes)
                    steps.append((nodes[piece[:k - 1]] << 21 | ord(piece[k - 1]), nodes[piece[:k]]))
        self.steps, self.nodes = np.array(sorted(steps), np.int64).reshape(-1, 2).T.copy()
        self.ends = np.array([self.ids.get(beginning, -1) for beginning in nodes])
        self.weigh(np.full(self.size, -math.log(self.size)) if weights is None else weights)

    def weigh(self, weights: np.ndarray) -> None:
        self.weights = np.asarray(weights, float)
        self.pieces = {piece: float(weights[i]) for piece, i in self.ids.items()}

    def _spelled(self, char: str) -> float:
        """ln P of a character spelled in bytes."""
        return float(sum(self.weights[self.byte_ids[b]] for b in char.encode()))

    def _edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Where each piece fits: start, end, piece and ln P, then each word's first place and last place.

        Words lie one after another, each with a place before, between and after
        its characters.  A character that is no piece is spelled in bytes; its
        piece is -1 - its code point.
        """
        codes = np.frombuffer("".join([WORD_START + w for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        last = np.cumsum(sizes + 1) - 1
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
        place = np.arange(len(codes)) + np.repeat(np.arange(len(words)), sizes)
        at, node, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            step = node << 21 | codes[at + length]
            k = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            fits = self.steps[k] == step
            at, node, length = at[fits], self.nodes[k[fits]], length + 1
            piece = self.ends[node]
            whole = piece >= 0
            found.append((place[at[whole]], place[at[whole]] + length, piece[whole], self.weights[piece[whole]]))
            if length == 1:
                other = np.ones(len(codes), bool)
                other[at[whole]] = False
                chars, which = np.unique(codes[other], return_inverse=True)
                spelled = np.array([self._spelled(chr(c)) for c in chars.tolist()], float)
                found.append((place[other], place[other] + 1, -1 - codes[other], spelled[which]))
            on = room[at] > length
            at, node = at[on], node[on]
        return *map(np.concatenate, zip(*found)), last - sizes, last

    @staticmethod
    def _summed(begin: np.ndarray, size: int, source: np.ndarray, target: np.ndarray, weight: np.ndarray,
                turn: np.ndarray) -> np.ndarray:
        """ln of the summed probability of all ways from `begin` to each place.

        Edges with the same turn are taken at once; no two of them have the same target.
        """
        total = np.full(size, -np.inf)
        total[begin] = 0.0
        order = np.argsort(turn, kind="stable")
        source, target, weight = source[order], target[order], weight[order]
        bounds = np.flatnonzero(np.diff(turn[order], prepend=-1, append=-1)).tolist()
        for a, b in zip(bounds, bounds[1:]):
            to = target[a:b]
            total[to] = np.logaddexp(total[to], total[source[a:b]] + weight[a:b])
        return total

    def words(self, words: list[str]) -> np.ndarray:
        """ln of each word's probability, summed over all of its segmentations."""
        if not words:
            return np.zeros(0)
        start, end, _, weight, first, last = self._edges(words)
        offset = np.repeat(first, last - first + 1)
        return self._summed(first, len(offset), start, end, weight, start - offset[start])[last]

    def word(self, word: str) -> float:
        return float(self.words([word])[0])

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected in spellings of the words."""
        if not words:
            return np.zeros(self.size)
        start, end, piece, weight, first, last = self._edges(words)
        offset, final = np.repeat(first, last - first + 1), np.repeat(last, last - first + 1)
        forward = self._summed(first, len(offset), start, end, weight, start - offset[start])
        backward = self._summed(last, len(offset), end, start, weight, final[end] - end)
        share = np.exp(forward[start] + weight + backward[end] - forward[final[start]])
        counts = np.bincount(piece[piece >= 0], share[piece >= 0], self.size)
        chars, which = np.unique(piece[piece < 0], return_inverse=True)
        for char, n in zip(chars.tolist(), np.bincount(which, share[piece < 0], len(chars))):
            for b in chr(-1 - char).encode():
                counts[self.byte_ids[b]] += n
        return counts


def expected_counts(words: DataFrame, lattice: Lattice) -> np.ndarray:
    """How often each piece is expected in spellings of the words in the only column of `words`."""

    def run(batches):
        counts = np.zeros(lattice.size)
        for batch in batches:
            counts += lattice.expected(batch.column(0).to_pylist())
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(at.astype(np.int32)), "n": pa.array(counts[at])})

    found = (words.mapInArrow(run, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n"))
             .toArrow())  # one row for each piece at most
    counts = np.zeros(lattice.size)
    counts[found["piece"].to_numpy()] = found["n"].to_numpy()
    return counts


def piece_weights(words: list[str] | DataFrame, model: bytes) -> np.ndarray:
    """ln P of each piece, fitted to distinct words by expectation and maximisation."""
    lattice = Lattice(model)
    for _ in range(FITTING_ROUNDS):
        counts = expected_counts(words, lattice) if isinstance(words, DataFrame) else lattice.expected(words)
        if not counts.any():
            break
        counts += 1e-3
        lattice.weigh(np.log(counts / counts.sum()))
    return lattice.weights


def _discount(once: int, twice: int) -> float:
    """What each count gives up for unseen cases, from how many cases were seen once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.5


def sentence_key(sentence: bytes) -> bytes:
    """A short key for a sentence; it holds a blank, so no word equals it."""
    return b" " + md5(sentence).hexdigest().encode()


def add_up(texts: DataFrame, terms: DataFrame, sentences: bool) -> DataFrame:
    """(id, text_key, train, copies, n, n_sentences, and SUMMED) for (id, text, train) rows, text being UTF-8.

    Sums the columns SUMMED of `terms` over the words of each text, and over its
    sentences if asked; n is the number of words and
    n_sentences that of sentences.  Sentences that `terms` lacks add nothing.
    Rows equal in id and text become one, with their number.
    """
    top = (terms.filter(F.length("term") <= FREQUENT_TERM_CHARS).orderBy(F.desc("n"), "term").limit(FREQUENT_TERMS)
           .select("term", *SUMMED).toArrow())
    context = texts.sparkSession.sparkContext
    frequent = context.broadcast(({t.encode(): i for i, t in enumerate(top["term"].to_pylist())},
                                  np.column_stack([top[v].to_numpy().astype(float) for v in SUMMED])))
    slots = common.bitmap(terms.filter(F.col("term").startswith(" "))
                          .select(F.conv(F.substring("term", 2, 6), 16, 10).cast("long").alias("slot"))) \
        if sentences else None
    listed = context.broadcast(slots)  # of a fixed size

    def run(batches):
        """A row for each text with the sum of its frequent terms, and one for each other term in it."""
        (places, table), bits = frequent.value, listed.value
        for batch in batches:
            rows, names, times, sums = [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                words = text.lower().split()
                found, n_sentences = Counter(words), 0
                if sentences:
                    keys = [sentence_key(s) for s in sentences_of(words)]
                    n_sentences = len(keys)
                    slots = [int(key[1:7], 16) for key in keys]
                    found.update([key for key, x in zip(keys, slots) if bits[x >> 3] >> (x & 7) & 1])
                at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                n = np.fromiter(found.values(), np.int64, len(found))
                sums.append((len(words), n_sentences, *np.einsum("i,ij->j", n[at >= 0], table[at[at >= 0]])))
                others, terms_here = np.flatnonzero(at < 0), list(found)
                rows += [i] * len(others)
                names += [terms_here[j] for j in others.tolist()]
                times.append(n[others])
            # These names equal no term, so the texts' own rows join nothing; one of a batch has each name.
            names += [b" %d" % i for i in range(len(sums))]
            at = pa.array(rows + [*range(len(sums))], pa.int64())
            own = np.array(sums, float).reshape(-1, 2 + len(SUMMED)).T
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(at), "text_key": batch.column(2).take(at),
                "train": batch.column(3).take(at), "term": pa.array(names, pa.binary()).cast(pa.string()),
                "times": pa.array(np.concatenate([*times, np.zeros(len(sums), np.int64)])),
                **{k: pa.concat_arrays([pa.nulls(len(rows), pa.float64()), pa.array(x)])
                   for k, x in zip(("n", "n_sentences", *(f"own_{v}" for v in SUMMED)), own)}})

    kind = texts.schema["id"].dataType.simpleString()
    parts = (texts.select("id", "text", F.xxhash64("text").alias("text_key"), "train")
             .mapInArrow(run, f"id {kind}, text_key long, train boolean, term string, times long, n double, "
                              "n_sentences double, " + ", ".join(f"own_{v} double" for v in SUMMED)))
    copies = F.count("n")
    both = [((F.sum(f"own_{v}") + F.sum(F.coalesce(F.col("times") * F.col(v), F.lit(0)))) / copies).alias(v)
            for v in SUMMED]
    return (parts.join(terms.select("term", *SUMMED), "term", "left").groupBy("id", "text_key", "train")
            .agg(copies.alias("copies"), (F.sum("n") / copies).alias("n"),
                 (F.sum("n_sentences") / copies).alias("n_sentences"), *both))


def score_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Scores of all rows of (doc_id, text, train), learned from the rows whose `train` is true.

    Returns doc_id, train, n_tokens (words and the text's end), n_known (of
    these, seen in training), train_tokens, base_score (log10 probability under
    smoothed word frequencies) and score (log10 probability under the lattice
    model).  A sentence that stands in one place only is not taken whole there:
    a training text is no evidence for itself.  A null or empty text has its end
    alone.  Rows equal in id and text have equal scores and all stay.
    """
    docs = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    sentence = F.col("term").startswith(" ")
    recurs = (F.col("n") > 1) & (F.col("n_train") > 0)
    # Sentences that stand in one place count in the totals; their texts are not needed any more.
    counts = common.materialise(term_counts(docs).select(
        sentence.alias("sentence"), F.when(~sentence | recurs, F.col("term")).alias("term"), "n", "n_train"), "counts")
    n_texts = docs.filter("train").count()
    seen = {r.sentence: r for r in counts.groupBy("sentence").agg(
        F.count_if(F.col("n_train") > 0).alias("distinct"), F.sum("n_train").alias("total"),
        F.count_if(F.col("n_train") == 1).alias("once"), F.count_if(F.col("n_train") == 2).alias("twice")).collect()}
    known_words, all_words = (seen[False].distinct, seen[False].total) if False in seen else (0, 0)
    total, distinct = all_words + n_texts, known_words + (n_texts > 0)
    scale = math.log10(total + 0.5 * (distinct + 1))
    words = counts.filter("not sentence")
    lattice = Lattice(model, piece_weights(words.filter("n_train > 0").select("term"), model))
    discount = _discount(seen[False].once, seen[False].twice) if known_words else 0.5
    left = discount * known_words / total if known_words else 1.0

    def spell(batches):
        for batch in batches:
            n = batch.column(2).to_numpy()
            whole = np.log(np.where(n > 0, n - discount, 1) / total) if total else np.zeros(len(n))
            rest = math.log(left) + lattice.words(batch.column(0).to_pylist())
            scores = np.where(n > 0, np.logaddexp(whole, rest), rest) / LN10
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             ["term", "n", "n_train", "spelled"])

    spelled = common.materialise(
        words.select("term", "n", "n_train").mapInArrow(spell, "term string, n long, n_train long, spelled double")
        .select("term", "n", (F.col("n_train") > 0).cast("long").alias("known"),
                (F.log10(F.col("n_train") + 0.5) - F.lit(scale)).alias("base"), "spelled", F.lit(0.0).alias("single")),
        "words")

    terms, by_words = spelled, 0.0
    if True in seen and seen[True].distinct:
        given_up, n_sentences = _discount(seen[True].once, seen[True].twice), seen[True].total
        by_words = math.log10(given_up * seen[True].distinct / n_sentences)
        # What taking a sentence whole adds to the log probability of taking it word by word.
        recurring = counts.filter("sentence and term is not null").select(
            F.struct(F.concat(F.lit(" "), F.md5(F.col("term").cast("binary"))).alias("term"), "n", "n_train").alias("id"),
            F.substring("term", 2, 1 << 30).cast("binary").alias("text"), F.lit(True).alias("train"))
        whole = F.log10((F.col("id.n_train") - F.lit(given_up)) / F.lit(float(n_sentences)))
        more = whole - F.col("spelled") - F.lit(by_words)
        gain = F.greatest(more, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(more)))
        once = F.col("id.n_train") == 1
        gains = add_up(recurring, spelled, sentences=False).select(
            "id.term", "id.n", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"),
            F.when(once, 0.0).otherwise(gain).alias("spelled"), F.when(once, gain).otherwise(0.0).alias("single"))
        terms = common.materialise(spelled.unionByName(gains), "terms")

    end_base, end = math.log10(n_texts + 0.5) - scale, math.log10((n_texts + 0.5) / (total + 1)) + by_words
    summed = add_up(docs.select(F.col("doc_id").alias("id"), common.utf8("text").alias("text"), "train"), terms,
                    sentences=True)
    return (summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("id").alias("doc_id"), "train", (F.col("n") + 1).cast("long").alias("n_tokens"),
                    (F.col("known") + int(n_texts > 0)).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.lit(end_base)).alias("base_score"),
                    (F.col("spelled") + F.when(F.col("train"), 0.0).otherwise(F.col("single"))
                     + F.col("n_sentences") * F.lit(by_words) + F.lit(end)).alias("score")))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probability of every document; a fifth of them is held out from learning."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        model = f.read()
    docs = common.documents(spark, base_dir).withColumn("train", common.fold("doc_id", 5) != 1)
    return score_texts(docs, model).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                                           "train_tokens", "base_score", "score")
