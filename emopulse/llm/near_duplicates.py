"""Near-duplicate documents by MinHash: one-permutation hashing, banded buckets and star-shaped candidates.

1. Each text becomes its set of word shingles, hashed once.  The hash range is cut
   into ``bands * rows`` bins and each bin keeps its smallest hash.  An empty bin
   borrows from a filled one, chosen in a random order that is the same for all
   texts ("optimal densification"), so even tiny sets give independent draws.
2. Texts with equal sets are one class, which goes on as a single member.
3. Each band of ``rows`` bins names a bucket.  Two sets of similarity ``s`` share at
   least one bucket with probability ``1 - (1 - s**rows)**bands``.
4. A bucket's smallest member is its hub; each other member is compared with the hub alone,
   on their full sets, so candidates form stars and grow with a bucket's size, not with its square.
5. Most buckets then lie in one component.  Members of those that do not may still miss a link to
   each other.  Families of such members, joined by common buckets, are mostly edited copies of one text, so
   nearly all their shingles are common and tell nothing.  Each member is therefore described by how its set differs
   from the family's usual one.  Two members that are similar enough differ from it alike in many places, while
   separate edits hardly ever coincide; only members that share enough differences are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emopulse.llm.components import connected_components
from emopulse.llm.wordhash import mix, shingle_sets, text_blocks
from emopulse.runtime import new_workspace, ship_by_value, write_table

ship_by_value(__name__)

BANDS, ROWS = 48, 8


def donor_order(bins: int) -> np.ndarray:
    """For each bin, the order in which it asks the other bins for a value if it is empty."""
    return np.argsort(np.random.default_rng(11).random((bins, bins)), axis=1).astype(np.int32)


def signatures(hashes: np.ndarray, first: np.ndarray, bins: int, donors: np.ndarray) -> np.ndarray:
    """One row of ``bins`` minima for each set; ``hashes`` ascend within a set.  An empty set's row is all zero."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    cell = owner * bins + bin_of
    smallest = np.ones(len(cell), bool)
    np.not_equal(cell[1:], cell[:-1], out=smallest[1:])
    out = np.zeros((len(first) - 1) * bins, np.uint64)
    filled = np.zeros(len(out), bool)
    out[cell[smallest]] = hashes[smallest]
    filled[cell[smallest]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(first) > 0, bins))
    for attempt in range(bins):
        if not len(empty):
            break
        place = empty % bins
        donor = empty - place + donors[place, attempt]
        found = filled[donor]
        out[empty[found]] = out[donor[found]]
        empty = empty[~found]
    return out.reshape(-1, bins)


def sketches(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Per row of ``docs (id, text_key, text)``: size of its shingle set, a 128-bit key of the set and one bucket for each band."""
    donors = docs.sparkSession.sparkContext.broadcast(donor_order(bands * rows))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        salts = mix(np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(32))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                sets = shingle_sets(texts[a:b], shingle_words)
                n = np.diff(sets.first)
                sums = [np.concatenate(([0], np.cumsum(h, dtype=np.uint64))) for h in (mix(sets.hashes + np.uint64(k)) for k in (1, 2))]
                keys = [(s[sets.first[1:]] - s[sets.first[:-1]]).view(np.int64) for s in sums]
                minima = signatures(sets.hashes, sets.first, bands * rows, donors.value).reshape(b - a, bands, rows)
                buckets = mix((mix(minima) * weights).sum(axis=2, dtype=np.uint64) + salts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * bands), pa.array(buckets.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["id", "text_key"]).slice(a, b - a).columns, pa.array(n), *map(pa.array, keys), lists],
                    ["id", "text_key", "n_shingles", "set_a", "set_b", "buckets"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, text_key long, n_shingles long, set_a long, set_b long, buckets array<long>")


def compare_pairs(pairs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``pairs (a, b)`` with ``alike``: whether their full shingle sets share at least ``percent`` of their union."""
    texts = [members.select(F.col("member").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            for a, b in text_blocks(left):
                x, y = shingle_sets(left[a:b], shingle_words), shingle_sets(right[a:b], shingle_words)
                alike = np.zeros(b - a, bool)
                for i in range(b - a):
                    one, two = x.hashes[x.first[i]:x.first[i + 1]], y.hashes[y.first[i]:y.first[i + 1]]
                    both = np.sort(np.concatenate((one, two)), kind="stable")
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    alike[i] = shared > 0 and 100 * shared >= percent * (len(both) - shared)
                yield batch.select(["a", "b"]).slice(a, b - a).append_column("alike", pa.array(alike))

    return pairs.join(texts[0], "a").join(texts[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, alike boolean")


def differences(members: DataFrame, shingle_words: int) -> DataFrame:
    """``members (member, component, family, n_shingles, text)`` without texts, with ``odd``: shingles that either the member or its family's usual set lacks.

    The usual set holds the shingles of more than half of the family, so it is at most twice as large as an average set.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                sets = shingle_sets(texts[a:b], shingle_words)
                family = np.repeat(batch.column("family").to_numpy()[a:b], np.diff(sets.first))
                yield pa.RecordBatch.from_arrays([pa.array(family), pa.array(sets.hashes.view(np.int64))], ["family", "shingle"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, usual = batch.column("text").to_pylist(), batch.column("usual")
            for a, b in text_blocks(texts):
                sets = shingle_sets(texts[a:b], shingle_words)
                odd = [np.setxor1d(sets.hashes[sets.first[i]:sets.first[i + 1]].view(np.int64), usual[a + i].values.to_numpy(), assume_unique=True)
                       for i in range(b - a)]
                yield batch.select(["member", "component", "family", "n_shingles"]).slice(a, b - a).append_column("odd", pa.array(odd, pa.list_(pa.int64())))

    sizes = members.groupBy("family").agg(F.count("*").alias("size"))
    held = members.select("family", "text").mapInArrow(shingles, "family long, shingle long").groupBy("family", "shingle").agg(F.count("*").alias("holders"))
    usual = held.join(sizes, "family").groupBy("family").agg(F.collect_list(F.when(F.expr("2 * holders > size"), F.col("shingle"))).alias("usual"))
    return (members.join(usual, "family").select("member", "component", "family", "n_shingles", "text", "usual")
            .mapInArrow(compare, "member long, component long, family long, n_shingles long, odd array<long>"))


def telling_pairs(members: DataFrame, folder: str, shingle_words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``members (member, component, family, n_shingles, text)`` that join all components of a family which similar members join.

    Sets ``x`` and ``y`` with ``dx`` and ``dy`` differences from the usual set, ``both`` of them in common, differ from each other
    in ``dx + dy - 2 * both`` shingles.  They reach ``percent`` if and only if ``2 * (100 + percent) * both`` is at least the sum
    of their ``distance``, ``(100 + percent) * dx - (100 - percent) * |x|``.  If that sum is not above 0, both are similar to the
    family's nearest member as well, so pairs with that one suffice.  All other pairs share a difference; at the first one they share,
    each must have enough shared differences ahead.
    """
    odd = write_table(differences(members, shingle_words), f"{folder}/differences")
    odd = odd.withColumn("distance", (100 + percent) * F.size("odd") - (100 - percent) * F.col("n_shingles"))
    nearest = odd.groupBy("family").agg(F.min(F.struct("distance", "member", "component")).alias("nearest"))
    odd = odd.join(nearest, "family")
    central = odd.where("distance + nearest.distance <= 0 and component != nearest.component").select(F.col("nearest.member").alias("a"), F.col("member").alias("b"))

    places = odd.select("member", "component", "family", "n_shingles", "distance", F.col("nearest.distance").alias("least"),
                        F.size("odd").alias("n_odd"), F.explode("odd").alias("shingle"))
    common = places.groupBy("family", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ahead = F.row_number().over(Window.partitionBy("member").orderBy(F.desc("holders"), "shingle"))
    telling = places.join(common, ["family", "shingle"]).withColumn("ahead", ahead)
    telling = telling.where(f"{2 * (100 + percent)} * ahead >= distance + least and {percent} * (n_odd - ahead) <= {100 - percent} * n_shingles")
    telling = write_table(telling.select("member", "component", "family", "shingle", "distance", "ahead"), f"{folder}/telling")
    meet = F.expr(f"""x.family = y.family and x.shingle = y.shingle and x.member < y.member and x.component != y.component
                      and x.distance + y.distance > 0 and {2 * (100 + percent)} * least(x.ahead, y.ahead) >= x.distance + y.distance""")
    pairs = telling.alias("x").join(telling.alias("y"), meet)
    return pairs.select(F.col("x.member").alias("a"), F.col("y.member").alias("b")).union(central).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose word shingle sets have ``percent`` of their union in common, directly or through others.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id of the group) and ``kept`` (true for the row that
    has that id).  A null, empty or blank text has an empty set and is linked with
    nothing.  A text shorter than a shingle has its whole sequence as its only one.
    Each row is judged by its own text, also if it repeats an id.  A null id can
    belong to a group but never names it; a group of null ids alone has a null name
    and each of its rows is kept.  Other columns are not looked at.
    """
    folder = new_workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    sketch = write_table(sketches(docs, shingle_words, bands, rows), f"{folder}/sketches")

    classes = (sketch.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min(F.struct("id", "text_key")).alias("first"), F.min("id").alias("name"), F.first(F.struct("n_shingles", "buckets")).alias("sketch")))
    classes = write_table(classes.select(F.monotonically_increasing_id().alias("member"), "set_a", "set_b", "first", "name", "sketch.*"), f"{folder}/classes")
    placed = classes.select("member", F.explode("buckets").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("member").alias("hub"), F.max("member").alias("last")).where("hub < last").drop("last")
    stars = write_table(placed.join(hubs, "bucket").where("member != hub"), f"{folder}/stars")
    pairs = stars.select(F.col("hub").alias("a"), F.col("member").alias("b")).distinct()

    used = stars.select("member").union(stars.select("hub")).distinct().join(classes.select("member", "first"), "member")
    used = used.select("member", F.col("first.id").alias("known_id"), F.col("first.text_key").alias("text_key"))
    texts = docs.join(used, (docs["text_key"] == used["text_key"]) & docs["id"].eqNullSafe(used["known_id"])).select("member", "text").dropDuplicates(["member"])
    texts = write_table(texts, f"{folder}/texts")
    compared = write_table(compare_pairs(pairs, texts, shingle_words, percent), f"{folder}/compared")
    components = connected_components(compared.where("alike").select("a", "b")).withColumnRenamed("node", "member")

    # Each member but the hub has met the hub alone, so those in different components can still miss a link.
    left = stars.join(components, "member", "left").select("bucket", "member", F.coalesce("component", "member").alias("component"))
    still = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("member").alias("first")).where("low < high")
    met = write_table(left.join(still.select("bucket", "first"), "bucket").select("member", "component", "first").distinct(), f"{folder}/met")
    families = connected_components(met.select("member", "first")).select(F.col("node").alias("member"), F.col("component").alias("family"))
    open_ = met.select("member", "component").distinct().join(families, "member", "left").withColumn("family", F.coalesce("family", "member"))
    open_ = write_table(open_.join(classes.select("member", "n_shingles"), "member").join(texts, "member"), f"{folder}/open")
    missed = compare_pairs(telling_pairs(open_, folder, shingle_words, percent), texts, shingle_words, percent).where("alike")
    ends = [open_.select(F.col("member").alias(side), F.col("component").alias(f"{side}_component")) for side in "ab"]
    missed = missed.join(ends[0], "a").join(ends[1], "b").select("a_component", "b_component")
    merged = connected_components(missed).select(F.col("node").alias("component"), F.col("component").alias("whole"))

    grouped = (classes.select("set_a", "set_b", "member", "name").join(components, "member", "left").withColumn("component", F.coalesce("component", "member"))
               .join(merged, "component", "left").withColumn("component", F.coalesce("whole", "component")))
    names = grouped.groupBy("component").agg(F.min("name").alias("name"))
    named = grouped.select("set_a", "set_b", "component").join(names, "component").drop("component")
    out = sketch.select("id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
