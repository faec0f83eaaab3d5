"""A hierarchical Pitman-Yor model of words, trained by Gibbs sampling, that scores whole documents.

Each word is drawn from the restaurant of the word before it.  The restaurants of
previous words with the same ending (the last two letters, or the whole of a short word)
share a parent, and all these share one grandparent, the distribution of words alone,
whose own base is even over all known words and one unknown.  A restaurant's customers
are the counts below it; its tables are customers of its parent.  Sampling seats all
customers anew, several times; probabilities are averaged over the later seatings.

The work runs in blocks of documents and buckets of words:

1. Each block of documents lists its distinct (previous word, word) pairs, by bucket, and
   the documents that use each pair.
2. Each bucket adds up the training counts of all blocks, and notes where each block's pairs
   stand in its list.  From then on hashes of words are no longer needed.
3. Each bucket seats its words' customers.  After every seating, the tables of each previous
   word are summed over all buckets by a shuffle; only totals per ending, of which there are
   at most 65,536, pass through the driver.
4. Each bucket answers the pairs of each block, and each block sums its documents.

A seating overwrites the one before it, unless probabilities are averaged over both.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emopulse.llm.piece_cache import ranges
from emopulse.llm.wordhash import LOWER, mix, split_words, text_blocks
from emopulse.runtime import new_workspace, ship_by_value, short_lived_shuffles, write_table

ship_by_value(__name__)

BLOCK_CHARS = 5_000_000
SEATINGS, BURN_IN = 6, 3
STRENGTH = 1.0
END = np.uint64(1)
"""Stands for the end of a text among the word hashes."""


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take, seated one after the other.

    The first customer opens a table.  The next one opens another with the weight
    ``fresh`` against the customers seated so far, less ``discount`` for each table.
    From the fortieth on, groups of a twentieth of those seated draw with one chance.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        step = max(1, seated // 20)
        chance = fresh[left] / (seated - discount * tables[left] + fresh[left])
        if step == 1:
            tables[left] += rng.random(len(left)) < chance
        else:
            tables[left] += rng.binomial(np.minimum(step, customers[left] - seated), chance)
        seated += step
        left = left[customers[left] > seated]
    return tables


class Totals(NamedTuple):
    """What a seating needs to know about the other buckets, besides the restaurants of previous words."""

    customers: np.ndarray
    """Customers of each ending's restaurant."""
    tables: np.ndarray
    """Tables of each ending's restaurant."""
    word_tables: int
    """Tables of the restaurant of words alone."""


class Corpus(NamedTuple):
    known: int
    """Distinct words in the training tokens."""
    discounts: tuple[float, float, float]
    """For the restaurants of previous words, of endings and of words alone."""


class Bucket:
    """The restaurants' dishes for the words of one bucket; pairs ascend by word and context."""

    def __init__(self, row: dict):
        self.number, self.first = row["bucket"], np.array(row["first"])
        """``first`` tells where the restaurants of each share begin."""
        words, pairs = row["n_words"], row["n_pairs"]
        self.counts, self.place = unpack(row["counts"], pairs, "i8"), unpack(row["place"], pairs, "u4")
        endings = unpack(row["endings"], int(self.first[-1]), "u2").astype(np.int64)
        owner = np.repeat(np.arange(words), unpack(row["per_word"], words, "u4"))
        group = owner << 16 | endings[self.place]
        self.pair_first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        self.group = np.repeat(np.arange(len(self.pair_first)), np.diff(self.pair_first, append=len(group)))
        self.ending, self.owner = group[self.pair_first] & 0xFFFF, owner[self.pair_first]
        self.group_first = np.searchsorted(self.owner, np.arange(words))
        self.tables = np.minimum(self.counts, 1)
        self.ending_tables = np.minimum(self.ending_customers, 1)
        self.word_tables = np.minimum(self.word_customers, 1)

    @property
    def ending_customers(self) -> np.ndarray:
        return np.add.reduceat(self.tables, self.pair_first)

    @property
    def word_customers(self) -> np.ndarray:
        return np.add.reduceat(self.ending_tables, self.group_first)

    def word_chances(self, corpus: Corpus, totals: Totals) -> np.ndarray:
        """Each word's probability whatever stands before it."""
        discount = corpus.discounts[2]
        fresh = (STRENGTH + discount * totals.word_tables) / (corpus.known + 1)
        return (self.word_customers - discount * self.word_tables + fresh) / (STRENGTH + totals.tables.sum())

    def ending_chances(self, corpus: Corpus, totals: Totals) -> np.ndarray:
        """Each word's probability after an ending."""
        discount = corpus.discounts[1]
        fresh = (STRENGTH + discount * totals.tables[self.ending]) * self.word_chances(corpus, totals)[self.owner]
        return (self.ending_customers - discount * self.ending_tables + fresh) / (STRENGTH + totals.customers[self.ending])

    def seat_anew(self, corpus: Corpus, totals: Totals, tables: np.ndarray, turn: int) -> None:
        """Seat all customers, given the ``tables`` of each previous word's restaurant over all buckets."""
        rng = np.random.default_rng([turn, self.number])
        own, ending, alone = corpus.discounts
        after_ending, word = self.ending_chances(corpus, totals), self.word_chances(corpus, totals)
        self.tables = seat(self.counts, (STRENGTH + own * tables[self.place]) * after_ending[self.group], own, rng)
        self.ending_tables = seat(self.ending_customers, (STRENGTH + ending * totals.tables[self.ending]) * word[self.owner], ending, rng)
        even = (STRENGTH + alone * totals.word_tables) / (corpus.known + 1)
        self.word_tables = seat(self.word_customers, np.full(len(self.word_tables), even), alone, rng)

    def chances(self, corpus: Corpus, totals: Totals, tables: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """Probability of each pair's word after the word before it."""
        discount = corpus.discounts[0]
        fresh = (STRENGTH + discount * tables[self.place]) * self.ending_chances(corpus, totals)[self.group]
        return (self.counts - discount * self.tables + fresh) / (STRENGTH + customers[self.place])

    def share_out(self, values: np.ndarray) -> list[bytes]:
        """Sums of the pairs' ``values`` by restaurant, for each share."""
        total = np.bincount(self.place, values, self.first[-1]).astype(np.int64)
        return [pack(x) for x in np.split(total, self.first[1:-1])]

    def gather(self, parts: list[dict], name: str) -> np.ndarray:
        """One number for each restaurant, from the shares that hold some."""
        out = np.zeros(self.first[-1], np.int64)
        for part in parts:
            a, b = self.first[part["share"]:part["share"] + 2]
            out[a:b] = unpack(part[name], b - a, "i8")
        return out

    def state(self) -> bytes:
        return pack(np.concatenate((self.tables, self.ending_tables, self.word_tables)))

    def resume(self, state: bytes) -> None:
        sizes = np.cumsum([len(self.tables), len(self.ending_tables), len(self.word_tables)])
        self.tables, self.ending_tables, self.word_tables = np.split(unpack(state, int(sizes[-1]), "i8"), sizes[:-1])


def pack(values: np.ndarray) -> bytes:
    """Equal bytes of neighbours stand together, which packs them well."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(columns.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, size: int, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    columns = np.frombuffer(pa.decompress(packed, int(size) * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(columns.reshape(width, size).T).view(dtype).ravel()


def pack_places(places: np.ndarray) -> bytes:
    """For places in ascending order."""
    return pack(np.diff(places, prepend=0).astype(np.uint32))


def read_places(packed: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(packed, size, "u4"), dtype=np.int64)


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the context of each, and the number of tokens of each text.

    A context is the word before: its ending in the upper half, 32 bits of its hash in the lower.
    """
    words = split_words(texts)
    letters = LOWER[np.frombuffer(b" ".join([*((t or "").encode("utf-8", "surrogatepass") for t in texts), b""]), np.uint8)].astype(np.uint64)
    size = words.ends - words.starts
    last = [np.where(size >= k, letters[np.maximum(words.ends - k, 0)], 0) for k in (1, 2, 3)]
    shape = last[0] | last[1] << np.uint64(8) | np.where(size <= 3, last[2] << np.uint64(16) | np.uint64(1 << 24), 0).astype(np.uint64)
    context = mix(shape) >> np.uint64(48) << np.uint64(32) | words.hashes & np.uint64(0xFFFFFFFF)
    return np.insert(words.hashes, words.first[1:], END), np.insert(context, words.first[:-1], 0), np.diff(words.first) + 1


def list_pairs(docs: DataFrame, buckets: int) -> DataFrame:
    """Blocks of ``docs (id, held_out, text)``: a row of documents (``bucket`` -1) and a row of pairs for each bucket."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, held = batch.column("text").to_pylist(), batch.column("held_out").to_numpy(zero_copy_only=False)
            for a, b in text_blocks(texts, BLOCK_CHARS, 100_000):
                words, contexts, sizes = map(np.concatenate, zip(*(tokens_of(texts[a + i:a + j]) for i, j in text_blocks(texts[a:b]))))
                known, word = np.unique(words, return_inverse=True)
                before, place = np.unique(contexts, return_inverse=True)
                del words, contexts  # arrays with a number for each token take most of the memory
                # Words in the order of their buckets, so that a bucket's pairs are one slice.
                bucket = (mix(known) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                pairs = rank[word] << 32 | place
                del word, place
                by_pair = np.argsort(pairs)
                pairs, users = pairs[by_pair], np.repeat(np.arange(b - a, dtype=np.uint32), sizes)[by_pair]
                del by_pair
                first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
                pairs, uses = pairs[first], np.diff(first, append=len(pairs))
                train = np.add.reduceat((~held[a:b])[users].astype(np.int64), first)
                per_word = np.bincount(pairs >> 32, minlength=len(order))
                first_word = np.searchsorted(bucket[order], np.arange(buckets + 1))
                first_pair = np.concatenate(([0], np.cumsum(per_word)))[first_word]
                block = part << 32 | number
                number += 1
                rows = [{"block": block, "bucket": -1, "ids": batch.column("id").slice(a, b - a).to_pylist(), "held": held[a:b].tolist(), "sizes": sizes.tolist(),
                         "n_pairs": len(pairs), "uses": pack(uses.astype(np.uint32)), "users": pack(users)}]
                for k in range(buckets):
                    w, p = slice(first_word[k], first_word[k + 1]), slice(first_pair[k], first_pair[k + 1])
                    if p.start < p.stop:
                        contexts, place = np.unique(pairs[p] & 0xFFFFFFFF, return_inverse=True)
                        rows.append({"block": block, "bucket": k, "n_words": w.stop - w.start, "n_pairs": p.stop - p.start, "n_contexts": len(contexts),
                                     "words": pack(known[order[w]]), "per_word": pack(per_word[w].astype(np.uint32)),
                                     "contexts": pack(before[contexts]), "place": pack(place.astype(np.uint32)), "counts": pack(train[p])})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import ArrayType, StructField, StructType, _parse_datatype_string

    schema = StructType([StructField("ids", ArrayType(docs.schema["id"].dataType)), *_parse_datatype_string(
        "held array<boolean>, sizes array<long>, uses binary, users binary, block long, bucket int, n_words int, n_pairs int, n_contexts int, "
        "words binary, per_word binary, contexts binary, place binary, counts binary")])
    arrow = to_arrow_schema(schema)
    return docs.mapInArrow(blocks, schema)


DOCUMENTS = ["block", "ids", "held", "sizes", "n_pairs", "uses", "users"]


class Pairs(NamedTuple):
    """Pairs that ascend by word and context."""

    words: np.ndarray
    per_word: np.ndarray
    contexts: np.ndarray
    place: np.ndarray
    """Where in ``contexts`` each pair's context stands."""
    counts: np.ndarray


def read_pairs(row: dict) -> Pairs:
    return Pairs(unpack(row["words"], row["n_words"], "u8"), unpack(row["per_word"], row["n_words"], "u4").astype(np.int64),
                 unpack(row["contexts"], row["n_contexts"], "u8"), unpack(row["place"], row["n_pairs"], "u4").astype(np.int64), unpack(row["counts"], row["n_pairs"], "i8"))


def add_up(parts: list[Pairs]) -> Pairs:
    """One list of pairs with the summed counts of several."""
    words, per_word, contexts, place, counts = zip(*parts)
    known, word = np.unique(np.concatenate(words), return_inverse=True)
    before, context = np.unique(np.concatenate(contexts), return_inverse=True)
    shifts = np.cumsum([0, *map(len, contexts)])
    context = context[np.concatenate([p + shift for p, shift in zip(place, shifts)])]
    pairs, at = np.unique(np.repeat(word, np.concatenate(per_word)) << 32 | context, return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return Pairs(known, np.bincount(pairs >> 32, minlength=len(known)), before, pairs & 0xFFFFFFFF, total)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def merge_buckets(listed: DataFrame, buckets: int) -> DataFrame:
    """The pairs of all blocks, one row for each bucket, and the rows of documents as they are.

    A bucket's row also says where the pairs of each block stand in it (``asked``), and lists
    its restaurants by the share that sums them (``parts``).
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for home, rows in itertools.groupby(rows_of(batches), key=lambda row: row["home"]):
            if home < 0:
                yield from (pa.RecordBatch.from_pylist([{name: row[name] for name in DOCUMENTS}], schema=arrow) for row in rows)
                continue
            rows, parts, held = list(rows), [], 0
            for row in rows:
                parts.append(read_pairs(row))
                held += row["n_pairs"]
                if held > 2 * len(parts[0].counts) + 1_000_000:  # memory stays in proportion to the distinct pairs
                    parts = [add_up(parts)]
                    held = len(parts[0].counts)
            total = add_up(parts)
            del parts
            keys, asked = np.repeat(np.arange(len(total.words)), total.per_word) << 32 | total.place, []
            for row in rows:
                own = read_pairs(row)
                wanted = np.repeat(np.searchsorted(total.words, own.words), own.per_word) << 32 | np.searchsorted(total.contexts, own.contexts)[own.place]
                asked.append({"block": row["block"], "size": len(wanted), "at": pack_places(np.searchsorted(keys, wanted))})
            share = (mix(total.contexts) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            first = np.searchsorted(share[order], np.arange(buckets + 1))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            place, restaurants = place[total.place], total.contexts[order]
            customers = np.bincount(place, total.counts, len(order)).astype(np.int64)
            yield pa.RecordBatch.from_pylist([{
                "bucket": home, "n_words": len(total.words), "n_pairs": len(place), "per_word": pack(total.per_word.astype(np.uint32)), "place": pack(place.astype(np.uint32)),
                "counts": pack(total.counts), "endings": pack((restaurants >> np.uint64(32)).astype(np.uint16)), "first": first.tolist(), "asked": asked,
                "parts": [{"share": k, "size": b - a, "restaurants": pack(restaurants[a:b]), "customers": pack(customers[a:b])}
                          for k, (a, b) in enumerate(itertools.pairwise(first.tolist())) if a < b]}], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType, _parse_datatype_string

    schema = StructType([*listed.select(DOCUMENTS).schema, *_parse_datatype_string(
        "bucket int, n_words int, per_word binary, place binary, counts binary, endings binary, first array<int>, "
        "asked array<struct<block long, size int, at binary>>, parts array<struct<share int, size int, restaurants binary, customers binary>>")])
    arrow = to_arrow_schema(schema)
    home = F.when(F.col("bucket") < 0, -1 - F.col("block")).otherwise(F.col("bucket"))
    return listed.withColumn("home", home).repartition("home").sortWithinPartitions("home").mapInArrow(merge, schema)


def by_share(parts: DataFrame, total: Callable[[list[dict]], list[dict]], schema: str, name: str) -> DataFrame:
    """What ``total`` gives for the parts of each share, as a list ``name`` for each bucket."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in itertools.groupby(rows_of(batches), key=lambda row: row["share"]):
            yield pa.RecordBatch.from_pylist(total(list(rows)), schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    summed = parts.repartition("share").sortWithinPartitions("share").mapInArrow(add, schema)
    return summed.groupBy("bucket").agg(F.collect_list(F.struct(*summed.columns[1:])).alias(name))


def number_restaurants(rows: list[dict]) -> list[dict]:
    """Numbers for the restaurants of one share, which stand for their hashes from then on, and their customers."""
    known, at = np.unique(np.concatenate([unpack(r["restaurants"], r["size"], "u8") for r in rows]), return_inverse=True)
    total = np.bincount(at, np.concatenate([unpack(r["customers"], r["size"], "i8") for r in rows]), len(known)).astype(np.int64)
    ends = np.cumsum([r["size"] for r in rows])[:-1]
    return [{"bucket": r["bucket"], "share": r["share"], "size": r["size"], "at": pack_places(x), "customers": pack(total[x])} for r, x in zip(rows, np.split(at, ends))]


def sum_tables(rows: list[dict]) -> list[dict]:
    """Tables of one share's restaurants over all buckets."""
    at = [read_places(r["at"], r["size"]) for r in rows]
    total = np.bincount(np.concatenate(at), np.concatenate([unpack(r["tables"], r["size"], "i8") for r in rows])).astype(np.int64)
    return [{"bucket": r["bucket"], "share": r["share"], "tables": pack(total[x])} for r, x in zip(rows, at)]


def seat_buckets(rows: DataFrame, corpus: Corpus | None, totals: Totals | None, turn: int) -> DataFrame:
    """Seat every bucket anew, or for the first time without ``corpus``.

    Gives a row with the state of each bucket (``share`` -1) and rows with its tables by previous word.
    """

    def seating(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            bucket = Bucket(row)
            if corpus:
                bucket.resume(row["state"])
                bucket.seat_anew(corpus, totals, bucket.gather(row["sums"], "tables"), turn)
            sums = []
            for name, values in (("customers", bucket.ending_customers), ("tables", bucket.ending_tables)):
                total = np.bincount(bucket.ending, values, 1 << 16).astype(np.int64)
                sums += [{"name": name, "at": at, "n": total[at]} for at in np.flatnonzero(total).tolist()]
            levels = (bucket.counts, bucket.ending_customers, bucket.word_customers)
            other = [bucket.word_tables.sum(), (levels[2] > 0).sum(), *((x == k).sum() for x in levels for k in (1, 2))]
            sums += [{"name": "other", "at": k, "n": int(n)} for k, n in enumerate(other)]
            own = bucket.share_out(bucket.tables)
            yield pa.RecordBatch.from_pylist([{"bucket": bucket.number, "share": -1, "state": bucket.state(), "totals": sums}, *(
                {"bucket": bucket.number, "share": x["share"], "size": x["size"], "at": x["at"], "tables": own[x["share"]]} for x in row["links"])], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string("bucket int, share int, state binary, totals array<struct<name string, at long, n long>>, size int, at binary, tables binary")
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(seating, schema)


def with_sums(seated: DataFrame, turn: int) -> DataFrame:
    """Each bucket's state with the tables of its previous words over all buckets."""
    parts = seated.where("share >= 0").select("bucket", "share", "size", "at", "tables")
    sums = by_share(parts, sum_tables, "bucket int, share int, tables binary", "sums")
    return seated.where("share < 0").select("bucket", F.lit(turn).alias("turn"), "state").join(sums, "bucket")


def collect_totals(seated: DataFrame) -> tuple[Totals, list[int]]:
    """Totals per ending, and the numbers that hold for all words."""
    sums = seated.where("share < 0").select(F.inline("totals")).groupBy("name", "at").agg(F.sum("n").alias("n")).collect()
    out = {name: np.zeros(1 << 16, np.int64) for name in ("customers", "tables", "other")}
    for row in sums:
        out[row.name][row.at] = row.n
    return Totals(out["customers"], out["tables"], int(out["other"][0])), out["other"][:8].tolist()


def answer_pairs(rows: DataFrame, corpus: Corpus, history: dict[int, Totals]) -> DataFrame:
    """For every block and bucket: log10 of each pair's probability, averaged over the seatings in ``history``, and its word's count in training."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            bucket, chance = Bucket(row), 0
            customers = bucket.gather(row["links"], "customers")
            for seating in sorted(row["seatings"], key=lambda x: x["turn"]):
                bucket.resume(seating["state"])
                chance = chance + bucket.chances(corpus, history[seating["turn"]], bucket.gather(seating["sums"], "tables"), customers)
            logs = np.log10(chance / len(history)).astype(np.float32)
            word = bucket.owner[bucket.group]
            seen = np.bincount(word, bucket.counts).astype(np.int64)[word]
            for block in row["asked"]:
                at = read_places(block["at"], block["size"])
                yield pa.RecordBatch.from_arrays([pa.array([block["block"]]), pa.array([bucket.number], pa.int32()), pa.array([len(at)], pa.int32()),
                                                  pa.array([pack(logs[at])]), pa.array([pack(seen[at])])], ["block", "bucket", "n_pairs", "logs", "seen"])

    return rows.mapInArrow(answer, "block long, bucket int, n_pairs int, logs binary, seen binary")


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = 20_000_000) -> DataFrame:
    """Score every text with a model trained on the rows for which ``held_out`` is not true.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts, each raised by
    0.1) and ``score`` (by the model).  Null, empty and blank texts consist of their end.
    Rows that repeat an id are scored one by one.
    """
    folder = new_workspace(docs.sparkSession, "language-model")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    length = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 48 + length // (6 * block_tokens)
    with short_lived_shuffles(docs.sparkSession):
        lists = write_table(merge_buckets(list_pairs(docs, buckets), buckets), f"{folder}/lists")
        blocks, model = lists.where("bucket is null").select(DOCUMENTS), lists.where("bucket is not null")
        links = by_share(model.select("bucket", F.inline("parts")), number_restaurants, "bucket int, share int, size int, at binary, customers binary", "links")
        links = write_table(links, f"{folder}/links")
        model = model.select("bucket", "n_words", "n_pairs", "per_word", "place", "counts", "endings", "first", "asked").join(links, "bucket")

        corpus, totals, history, kept, rows = None, None, {}, [], model.drop("asked")
        for turn in range(SEATINGS + 1):
            seated = write_table(seat_buckets(rows, corpus, totals, turn), f"{folder}/seated")
            totals, (_, known, *rare) = collect_totals(seated)
            corpus = corpus or Corpus(known, tuple((once + 1) / (once + 2 * twice + 2) for once, twice in zip(rare[::2], rare[1::2])))
            last = write_table(with_sums(seated, turn), f"{folder}/sums-{max(turn, BURN_IN)}")
            rows = model.drop("asked").join(last, "bucket")
            if turn > BURN_IN:
                history[turn] = totals
                kept.append(last)
        total = blocks.select(F.explode(F.arrays_zip("held", "sizes")).alias("d")).where("not d.held").agg(F.sum("d.sizes")).first()[0] or 0
    seatings = functools.reduce(DataFrame.unionByName, kept).groupBy("bucket").agg(F.collect_list(F.struct("turn", "state", "sums")).alias("seatings"))
    answers = answer_pairs(model.join(seatings, "bucket"), corpus, history)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in itertools.groupby(rows_of(batches), key=lambda row: row["block"]):
            own, *parts = rows  # the documents, then the answers of all buckets in their order
            sizes = np.array(own["sizes"])
            uses, users = unpack(own["uses"], own["n_pairs"], "u4"), unpack(own["users"], int(sizes.sum()), "u4")
            logs = np.concatenate([unpack(p["logs"], p["n_pairs"], "f4") for p in parts]).astype(float)
            seen = np.concatenate([unpack(p["seen"], p["n_pairs"], "i8") for p in parts])
            base = np.log10((seen + 0.1) / (total + 0.1 * (corpus.known + 1)))
            sums = [np.bincount(users, np.repeat(x, uses), len(sizes)) for x in (seen > 0, base, logs)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own["ids"], batch_id), pa.array(own["held"]), pa.array(sizes), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(sizes), total)), pa.array(sums[1]), pa.array(sums[2])],
                [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    batch_id = to_arrow_type(docs.schema["id"].dataType)
    schema = StructType([StructField(id_col, docs.schema["id"].dataType), *_parse_datatype_string(
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    whole = blocks.withColumn("bucket", F.lit(-1)).unionByName(answers, allowMissingColumns=True)
    return whole.repartition("block").sortWithinPartitions("block", "bucket").mapInArrow(score, schema)
