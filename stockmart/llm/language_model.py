"""Hierarchical Pitman-Yor language model: log probabilities of whole texts.

Every word is drawn in the restaurant of its context, the word before it.
Contexts are hashed to ``CONTEXTS`` restaurants, which all share one parent
restaurant of single words; below it lies the uniform distribution. Words are
dealt out over groups. A task holds the customers of its group's words in all
restaurants; only the totals of each restaurant, a few thousand numbers, are
summed over the groups and sent to all.

Gibbs sweeps seat each word's customers anew given everyone else. A text's
probability averages the predictive probabilities of ``SAMPLES`` seatings.
Seatings are drawn from a fixed seed, so a task that runs again repeats them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.packing import back_to_batches, each_batch, each_row, numbered, pack, unpack
from stockmart.llm.text import ascii_lower, word_hashes, words
from stockmart.session import checkpoint_dir

CONTEXTS = 4096
SAMPLES = 3
BURN_IN = 2
BATCH_WORDS = 2_000_000
GROUP_WORDS = 4_000_000
END = np.uint64(0x2545F4914F6CDD1D)  # the token after a text's last word, and the context of its first
NO_KEY = int(np.iinfo(np.int64).max)
PART = "batch long, group int, kind int, words binary, sizes binary, contexts binary, others binary, ids binary"


@dataclass(frozen=True)
class Restaurants:
    """Discount and strength of the context restaurants and of their parent."""

    discount: float = 0.8
    strength: float = 5.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens in order, their contexts, their document's place in the batch, and the documents' ids and keys."""
    for batch in batches:
        found = batch.column("words")
        values, ends = found.flatten().to_numpy(zero_copy_only=False).view(np.uint64), found.offsets.to_numpy()
        ends = (ends - ends[0]).astype(np.int64)
        ids, row = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key")]), 0
        while row < len(found):
            until = max(row + 1, int(np.searchsorted(ends, ends[row] + BATCH_WORDS, side="right")) - 1)
            yield *_in_order(values[ends[row] : ends[until]], ends[row : until + 1] - ends[row]), ids[:, row:until]
            row = until


def _in_order(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of texts that end at ``ends``, sorted, each with its context and its text's place."""
    tokens = np.insert(values, ends[1:], END)
    before = np.concatenate([[END], tokens[:-1]])
    before ^= before >> np.uint64(32)
    before *= np.uint64(0x9E3779B97F4A7C15)
    contexts = ((before >> np.uint64(52)) % np.uint64(CONTEXTS)).astype(np.uint16)
    document = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends) + 1)
    order = np.argsort(tokens, kind="stable")
    return tokens[order], contexts[order], document[order]


def _part(group: int, kind: int, tokens: np.ndarray, contexts: np.ndarray, others: np.ndarray,
          ids: np.ndarray, batch: int = 0) -> pa.RecordBatch:
    """Entries sorted by token: each token once, its number of entries, and the entries."""
    begin = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    return pa.record_batch({
        "batch": pa.array([batch]), "group": pa.array([group], pa.int32()), "kind": pa.array([kind], pa.int32()),
        "words": pa.array([tokens[begin].tobytes()], pa.binary()),
        "sizes": pa.array([pack(np.diff(np.append(begin, len(tokens))))], pa.binary()),
        "contexts": pa.array([contexts.astype(np.uint16).tobytes()], pa.binary()),
        "others": pa.array([pack(others)], pa.binary()), "ids": pa.array([pack(ids)], pa.binary())})


def _by_group(tokens: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Of each group with tokens: its number and where they are."""
    group = (tokens % np.uint64(groups)).astype(np.min_scalar_type(groups))
    parts = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
    yield from ((g, part) for g, part in enumerate(parts) if len(part))


def _counted(tokens: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (token, context) pairs in order, with their summed counts."""
    order = np.lexsort((contexts, tokens))
    tokens, contexts, counts = tokens[order], contexts[order], counts[order]
    begin = np.flatnonzero(np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (contexts[1:] != contexts[:-1])]))
    return tokens[begin], contexts[begin], np.add.reduceat(counts, begin)


def customers(hashed: DataFrame, groups: int) -> DataFrame:
    """One row for each group of words: how often each follows each context in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, contexts, _, _ in _documents(batches):
            found = _counted(tokens, contexts, np.ones(len(tokens), np.int32))
            for g, part in _by_group(found[0], groups):
                yield _part(g, 0, *(x[part] for x in found), np.empty(0, np.int64))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for row in each_row(batches):
            parts = held.setdefault(row["group"], [])
            parts.append(_entries(row))
            # Pairs repeat from part to part, so sums take less room than the parts.
            if sum(len(p[0]) for p in parts[1:]) > len(parts[0][0]):
                parts[:] = [_counted(*map(np.concatenate, zip(*parts)))]
        for g, parts in held.items():
            yield _part(g, 0, *_counted(*map(np.concatenate, zip(*parts))), np.empty(0, np.int64))

    # One group a partition: a hash of the number would bring several to one task, which holds them in memory.
    return hashed.mapInArrow(count, PART).repartitionById(groups, "group").mapInArrow(add, PART)


def _entries(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.repeat(np.frombuffer(row["words"], np.uint64), unpack(row["sizes"])),
            np.frombuffer(row["contexts"], np.uint16), unpack(row["others"]))


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take, seated one after another.

    A customer opens a table with odds ``weight`` to (customers - discount *
    tables). After the first customers, the wait for the next new table is
    drawn at once, so a dish takes steps for its tables and not for its customers.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    open_ = np.flatnonzero(customers > 1)
    for seated in range(1, 16):
        if not len(open_):
            return tables
        rest = seated - discount * tables[open_]
        tables[open_] += rng.random(len(open_)) * (weight[open_] + rest) < weight[open_]
        open_ = open_[customers[open_] > seated + 1]
    seated = np.full(len(open_), 16.0)
    while len(open_):
        rest = seated - discount * tables[open_]
        with np.errstate(over="ignore"):
            seated = np.ceil(seated + rest * (rng.random(len(open_)) ** (-1 / weight[open_]) - 1) + 1e-9)
        inside = seated <= customers[open_]
        open_, seated = open_[inside], seated[inside]
        tables[open_] += 1
    return tables


class Group:
    """The customers of one group's words, and seatings drawn for them."""

    def __init__(self, row: dict, totals: dict, rates: Restaurants) -> None:
        self.words = np.frombuffer(row["words"], np.uint64)
        self.word = np.repeat(np.arange(len(self.words)), unpack(row["sizes"]))
        self.context = np.frombuffer(row["contexts"], np.uint16)
        self.count = unpack(row["others"])
        self.total = np.bincount(self.word, self.count, len(self.words))
        self.totals, self.rates, self.seed = totals, rates, row["group"]

    def seatings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per sample: tables of each (word, context), and each word's customers and tables in the parent."""
        r, rng, start = self.rates, np.random.default_rng(self.seed), self.totals
        tables = np.ones(len(self.word))
        for sweep in range(BURN_IN + SAMPLES):
            customers = np.bincount(self.word, tables, len(self.words))
            base = (r.parent_strength + r.parent_discount * start["words"]) / (start["words"] + 1)
            parent = seat(customers, np.full(len(customers), base), r.parent_discount, rng)
            share = (customers - r.parent_discount * parent + base) / (r.parent_strength + start["pairs"])
            weight = (r.strength + r.discount * start["tables"][self.context]) * share[self.word]
            tables = seat(self.count, weight, r.discount, rng)
            if sweep >= BURN_IN:
                customers = np.bincount(self.word, tables, len(self.words))
                yield tables, customers, seat(customers, np.full(len(customers), base), r.parent_discount, rng)


def _sums(model: DataFrame, of: callable) -> np.ndarray:
    """Sums over all groups of the arrays that ``of`` gives for a group's row, as rows of CONTEXTS + 2 numbers."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = np.concatenate(of(row))
                yield pa.record_batch({"at": pa.array(np.arange(len(values))), "value": pa.array(values.astype(np.float64))})

    found = model.mapInArrow(each, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros(max([CONTEXTS + 1, *(r["at"] for r in found)]) + 1)
    for r in found:
        sums[r["at"]] = r["value"]
    return sums.reshape(-1, CONTEXTS + 2)


def fit(model: DataFrame, rates: Restaurants) -> dict:
    """Totals of all restaurants: customers, then tables before and in each sample."""
    def plain(row: dict) -> list[np.ndarray]:
        _, contexts, counts = _entries(row)
        return [np.bincount(contexts, counts, CONTEXTS), [len(row["words"]) // 8, 0],
                np.bincount(contexts, minlength=CONTEXTS), [0, 0]]

    sums = _sums(model, plain)
    sums = sums if len(sums) > 1 else np.zeros((2, CONTEXTS + 2))
    totals = {"customers": sums[0, :CONTEXTS], "words": sums[0, CONTEXTS], "tables": sums[1, :CONTEXTS],
              "tokens": sums[0, :CONTEXTS].sum(), "pairs": sums[1, :CONTEXTS].sum()}

    def sampled(row: dict) -> list[np.ndarray]:
        group = Group(row, totals, rates)
        return [x for tables, customers, parent in group.seatings() for x in (
            np.bincount(group.context, tables, CONTEXTS), [customers.sum(), parent.sum()])]

    samples = _sums(model, sampled)
    return totals | {"samples": samples if len(samples) == SAMPLES else np.zeros((SAMPLES, CONTEXTS + 2))}


def scores(hashed: DataFrame, model: DataFrame, totals: dict, groups: int, rates: Restaurants) -> DataFrame:
    """For each row (id, key, words): tokens, known tokens, and the two log10 probabilities."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (tokens, contexts, document, ids) in numbered(_documents(batches)):
            for g, part in _by_group(tokens, groups):
                present, place = np.unique(document[part], return_inverse=True)
                yield _part(g, 1, tokens[part], contexts[part], place, ids[:, present].ravel(), number)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, v, r = totals["tokens"], totals["words"], rates
        held, known = None, None
        for row in each_row(batches):
            if held != row["group"]:
                held = row["group"]
                empty = {"group": held, "words": b"", "sizes": b"", "contexts": b"", "others": b""}
                group = Group(row if row["kind"] == 0 else empty, totals, rates)
                seatings = [tuple(x.astype(np.int32) for x in found) for found in group.seatings()]
                known = group.word * CONTEXTS + group.context
            if row["kind"] == 0:
                continue
            own, sizes = np.frombuffer(row["words"], np.uint64), unpack(row["sizes"])
            at = np.searchsorted(group.words, own)
            at[at == len(group.words)] = 0
            found = group.words[at] == own if len(group.words) else np.zeros(len(own), bool)
            word, seen = np.repeat(at, sizes), np.repeat(found, sizes)
            context, document = np.frombuffer(row["contexts"], np.uint16).astype(np.int64), unpack(row["others"])
            pair = np.searchsorted(known, word * CONTEXTS + context)
            pair[pair == len(known)] = 0
            both = seen & (known[pair] == word * CONTEXTS + context) if len(known) else seen
            pick = lambda x, where, which: np.where(where, x[which], 0.0) if len(x) else np.zeros(len(which))
            chance = np.zeros(len(word))
            for (tables, customers, parent), total in zip(seatings, totals["samples"]):
                base = (r.parent_strength + r.parent_discount * total[-1]) / (v + 1)
                share = (pick(customers, seen, word) - r.parent_discount * pick(parent, seen, word) + base) / (r.parent_strength + total[-2])
                own_tables = pick(group.count, both, pair) - r.discount * pick(tables, both, pair)
                chance += (own_tables + (r.strength + r.discount * total[context]) * share) / (
                    r.strength + totals["customers"][context])
            count = pick(group.total, seen, word)
            documents = unpack(row["ids"]).size // 2
            total = lambda x: np.bincount(document, x, documents)
            sums = np.stack([total(np.ones(len(document))), total(count > 0), total(np.log10((count + 1) / (n + v + 1))),
                             total(np.log10(chance / SAMPLES))])
            yield pa.record_batch({"batch": pa.array([row["batch"]]), "ids": pa.array([row["ids"]], pa.binary()),
                                   "sums": pa.array([sums.tobytes()], pa.binary())})

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for answers in each_batch(batches):
            ids, keys = np.concatenate([unpack(a["ids"]).reshape(2, -1) for a in answers], axis=1)
            sums = np.concatenate([np.frombuffer(a["sums"]).reshape(4, -1) for a in answers], axis=1)
            ids, first, which = np.unique(ids, return_index=True, return_inverse=True)
            tokens, known, base, score = (np.bincount(which, x) for x in sums)
            yield pa.record_batch({
                "id": pa.array(ids), "key": pa.array(keys[first]), "n_tokens": pa.array(tokens.astype(np.int64)),
                "n_known": pa.array(known.astype(np.int64)), "base_score": pa.array(base), "score": pa.array(score)})

    # Each group answers a batch with one row for all its documents; the batch then adds up the answers.
    dealt = hashed.mapInArrow(deal, PART).union(model).repartitionById(groups, "group").sortWithinPartitions("group", "kind")
    answers = dealt.mapInArrow(look_up, "batch long, ids binary, sums binary")
    return back_to_batches(answers).mapInArrow(
        gathered, "id long, key long, n_tokens long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                rates: Restaurants = Restaurants()) -> DataFrame:
    """Log10 probabilities of every text under a model of the texts where ``training`` is true.

    Letters A-Z count as lower case; a text's tokens are its words and one end,
    so null and empty texts have one token. ``base_score`` is that of single
    words with one added to each count. The result has a row for each row of ``docs``,
    with its key; repeated rows are scored each. Without training texts every word is unknown.
    """
    checkpoint_dir(docs.sparkSession)
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    groups = int(chars // (6 * GROUP_WORDS)) + 1
    hashed = docs.select(
        F.monotonically_increasing_id().alias("id"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
        F.coalesce(training, F.lit(False)).alias("training"), word_hashes(words(ascii_lower(text))).alias("words"))
    model = customers(hashed.where("training").drop("training"), groups).checkpoint()
    totals = fit(model, rates)
    found = scores(hashed.drop("training"), model, totals, groups, rates)
    return found.withColumns({key: F.nullif("key", F.lit(NO_KEY)), "train_tokens": F.lit(int(totals["tokens"])).cast("long")}).select(
        key, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability; a seventh, by a checksum of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
