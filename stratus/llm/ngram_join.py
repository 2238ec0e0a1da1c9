"""Documents with similar sets of word n-grams, by a blocked sparse matrix product.

The rows of the matrix are distinct sets, its columns hashed n-grams. Two sets of Jaccard similarity t
share an n-gram among the first ``n - ceil(t * n) + 1`` of each in any fixed order, so the first
product runs over those columns only, block by block, and adds up the pairs' overlaps. Pairs whose
overlap stays below what their sizes ask for are dropped. The others form candidate groups. Within a group whole rows are multiplied, and
the exact overlap decides.

All n-grams are counted first, and common ones come last in the order, so that passages which
many unrelated documents hold rarely make candidates. In a column with many rows each is only tied
to the first: all of them are then in one candidate group, which is cut into tiles if it is large,
so no task gets all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import components
from stratus.llm.tables import may_be_in, small_batches, staged
from stratus.llm.words import expand, hand_back, mix, pieces, runs, slices, squeeze, word_hashes

COMMON = 1 << 20
COUNTED_BITS = 40
PACKED_GRAMS = 2_000_000
LONG_COLUMN = 32
TILE_ROWS = 1024
BUCKET_ROWS = 256
CERTAIN = 1 << 30


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct n-grams of every text; with fewer words, the whole text's as one."""
    w, out = word_hashes(texts, any_case=True), []
    for i, n in enumerate(w.counts.tolist()):
        own = w.hashes[w.of(i)]
        out.append(np.unique(runs(own, min(words, n))) if n else own)
    return out


def _set_key(grams: np.ndarray) -> int:
    return int(mix(np.array([np.bitwise_xor.reduce(mix(grams + np.uint64(1))), len(grams)], np.uint64)).view(np.int64)[0])


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(h).view(np.int64))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar n-gram sets.

    Returns ``doc_id, n_shingles, component_id``; the component is named after its smallest
    ``doc_id``. Two documents link when ``100 * intersection >= percent * union``. A-Z count as a-z. Null texts and texts without words have an empty set
    and link with nothing. Repeated rows each return, rows without ``doc_id`` are left out. Sets are compared by 64-bit hashes.
    """

    ranges = max(256, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shift, spread = np.uint64(64 - COUNTED_BITS), (1 << COUNTED_BITS) / ranges

    def packed_codes(code: np.ndarray) -> pa.RecordBatch:
        edges = np.searchsorted(code, np.ceil(np.arange(ranges + 1) * spread))
        parts = [np.diff(code[a:b], prepend=int(np.ceil(r * spread))).astype(np.uint32) for r, (a, b) in enumerate(zip(edges, edges[1:]))]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(ranges, dtype=np.int32)), pa.array(np.diff(edges).astype(np.int32)),
                pa.array([squeeze(x) for x in parts], pa.binary()), *(pa.nulls(ranges, pa.int64()) for _ in range(3)),
            ],
            ["range", "codes", "packed", "doc_id", "n_shingles", "set_key"],
        )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and the leading bits of all n-grams, sorted and packed by range."""
        held = []
        for batch in slices(batches):
            sets = _sets(batch.column("text"), words)
            n = len(sets)
            keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n, dtype=np.int32) % ranges), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), keys],
                ["range", "codes", "packed", "doc_id", "n_shingles", "set_key"],
            )
            held.append((np.concatenate([np.empty(0, np.uint64), *sets]) >> shift).astype(np.int64))
            if sum(map(len, held)) > PACKED_GRAMS:
                yield packed_codes(np.sort(np.concatenate(held)))
                held = []
        if held:
            yield packed_codes(np.sort(np.concatenate(held)))

    def counted(key: tuple, table: pa.Table) -> pa.Table:
        """Pass document rows on, and count the n-grams of one range."""
        packed = table.filter(pc.is_valid(table.column("codes")))
        codes = [np.cumsum(expand(x, np.uint32), dtype=np.int64) for x in packed.column("packed").to_pylist()]
        code, held = np.unique(np.concatenate([np.empty(0, np.int64), *codes]), return_counts=True)
        code, held = code[held > LONG_COLUMN] + int(np.ceil(key[0].as_py() * spread)), held[held > LONG_COLUMN]
        rows = table.filter(pc.is_null(table.column("codes"))).select(["doc_id", "n_shingles", "set_key"])
        often = pa.table({"code": pa.array(code, pa.int64()), "held": pa.array(held, pa.int64())})
        return pa.concat_tables([rows, often], promote_options="default").select(["doc_id", "n_shingles", "set_key", "code", "held"])

    given = small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    seen = staged(
        given.mapInArrow(described, "range int, codes int, packed binary, doc_id long, n_shingles long, set_key long")
        .groupBy("range").applyInArrow(counted, "doc_id long, n_shingles long, set_key long, code long, held long"),
        "ngram-sets",
    )
    light = seen.where("code is null").select("doc_id", "n_shingles", "set_key")
    most = seen.where("code is not null").select("code", "held").orderBy(F.desc("held"), "code").limit(COMMON).toPandas().sort_values("code")
    common = docs.sparkSession.sparkContext.broadcast((most["code"].to_numpy(np.int64), most["held"].to_numpy(np.int64)))

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first n-grams of every distinct set. A common one is tied here, and goes on once for a piece."""
        known, held = common.value
        for batch in slices(batches, limit=4 << 20):
            sets = {_set_key(s): s for part in pieces(batch) for s in _sets(part.column("text"), words) if len(s)}
            if not sets:
                continue
            gram, key, size, often = [], [], [], []
            for k, s in sets.items():
                signed = s.view(np.int64)
                count = np.zeros(len(s), np.int64)
                if len(known):
                    code = (s >> shift).astype(np.int64)  # as sorted as s
                    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                    count = np.where(known[at] == code, held[at], 0)
                first = np.lexsort((signed, count))[: len(s) - -(-percent * len(s) // 100) + 1]
                gram.append(signed[first])
                often.append(count[first] > 0)
                key.append(np.full(len(first), k))
                size.append(np.full(len(first), len(s)))
            gram, key, size, often = map(np.concatenate, (gram, key, size, often))
            order = np.lexsort((key, gram))
            gram, key, size, often = gram[order], key[order], size[order], often[order]
            lead = np.maximum.accumulate(np.where(np.append(True, gram[1:] != gram[:-1]), np.arange(len(gram)), 0))
            tied = often & (lead != np.arange(len(gram)))
            place = np.where(tied, mix((gram ^ key).view(np.uint64)).view(np.int64), gram)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(key), pa.array(size), pa.array(key[lead], mask=~tied), pa.array(often)], ["gram", "set_key", "size", "tied_to", "common"])

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of sets that share a column, from rows sorted by column and set."""

        def pairs(t: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
            gram, key, size, common_ = t["gram"], t["set_key"], t["size"], t["common"]
            new = np.append(True, gram[1:] != gram[:-1])
            first = np.flatnonzero(new)
            rows = np.diff(np.append(first, len(gram)))
            group = np.cumsum(new) - 1
            star = (np.maximum.reduceat(common_.astype(np.int8), first).astype(bool) | (rows > LONG_COLUMN))[group]
            lead = first[group]
            at = np.flatnonzero(star & (lead != np.arange(len(gram))))
            found = [(lead[at], at, np.full(len(at), CERTAIN))]
            few = np.flatnonzero(~star & (rows[group] > 1))
            for step in range(1, LONG_COLUMN):
                here = few[:-step][group[few[:-step]] == group[few[step:]]] if step < len(few) else few[:0]
                if not len(here):
                    break
                found.append((here, here + step, np.ones(len(here), np.int64)))
            a, b, n = (np.concatenate(x) for x in zip(*found))
            fit = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            fit = (fit | (n == CERTAIN)) & (key[a] != key[b])
            a, b, n = a[fit], b[fit], n[fit]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[a], key[b], size[a], size[b], n)], ["a", "b", "size_a", "size_b", "overlap"])

        open_ = None
        for batch in batches:
            tied = batch.column("tied_to").is_valid()
            if tied.true_count:
                some = batch.filter(tied)
                yield pa.RecordBatch.from_arrays([some.column("tied_to"), some.column("set_key"), some.column("size"), some.column("size"), pa.array(np.full(len(some), CERTAIN))], ["a", "b", "size_a", "size_b", "overlap"])
                batch = batch.filter(pc.invert(tied))
            t = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("gram", "set_key", "size", "common")}
            new = np.append(True, (t["gram"][1:] != t["gram"][:-1]) | (t["set_key"][1:] != t["set_key"][:-1])) if len(batch) else np.empty(0, bool)
            t = {c: v[new] for c, v in t.items()}  # copies of a set
            if open_ is not None:
                t = {c: np.concatenate([open_[c], v]) for c, v in t.items()}
            if not len(t["gram"]):
                continue
            cut = int(np.searchsorted(t["gram"], t["gram"][-1]))
            if cut:
                yield from pairs({c: v[:cut] for c, v in t.items()})
            open_ = {c: v[cut:] for c, v in t.items()}
            if len(open_["gram"]) > LONG_COLUMN:  # a long column goes on with its first row
                yield from pairs(open_)
                open_ = {c: v[:1] for c, v in open_.items()} | {"common": np.array([True])}
        if open_ is not None:
            yield from pairs(open_)

    shared = (
        given.mapInArrow(columns, "gram long, set_key long, size long, tied_to long, common boolean")
        .repartition("gram").sortWithinPartitions("gram", "set_key")
        .mapInArrow(multiplied, "a long, b long, size_a long, size_b long, overlap long")
        .groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first("size_a").alias("size_a"), F.first("size_b").alias("size_b"))
    )
    # Columns beyond the first ones add as many as the larger rest of the two sets at most.
    rest = F.ceil(F.lit(percent) * F.greatest("size_a", "size_b") / 100) - 1
    asked = F.ceil(F.lit(percent) * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    groups = components(shared.where(F.col("overlap") + rest >= asked).select("a", "b"))

    owner = light.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    cuts = groups.groupBy("root").agg(F.ceil(F.count("*") / TILE_ROWS).alias("cuts"))
    members = staged(
        groups.join(cuts, "root").join(owner, groups["node"] == owner["set_key"])
        .select("doc_id", "set_key", "root", "cuts", F.pmod(F.xxhash64("set_key"), "cuts").alias("part")),
        "candidates",
    )
    placed = (
        given.where(may_be_in(members, "doc_id")).join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
        .select("text", "set_key", F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    )

    def linked(table: pa.Table) -> pa.Table:
        links = overlaps(table)
        hand_back()
        return links

    def overlaps(table: pa.Table) -> pa.Table:
        """Exact overlaps of the rows of each tile; links are kept as a tree for each connected group."""
        table = table.combine_chunks()
        rows = table.to_batches()[0]
        sets = [s for part in pieces(rows) for s in _sets(part.column("text"), words)]
        key, tile = rows.column("set_key").to_numpy(), rows.column("tile").to_numpy()
        true_key = np.array([_set_key(s) if len(s) else 0 for s in sets])
        size = np.array([len(s) for s in sets])
        owner_ = np.repeat(np.arange(len(sets)), size)
        column = np.concatenate(sets) ^ mix(tile.view(np.uint64))[owner_]  # tiles share no column
        order = np.argsort(column, kind="stable")
        column, owner_ = column[order], owner_[order]
        new = np.append(True, column[1:] != column[:-1])
        first = np.flatnonzero(new)
        begin, rows_in = first[np.cumsum(new) - 1], np.diff(np.append(first, len(column)))[np.cumsum(new) - 1]
        by_row = np.argsort(owner_, kind="stable")
        starts = np.append(0, np.cumsum(size))
        root = np.arange(len(sets))
        for i in range(len(sets)):
            at = by_row[starts[i] : starts[i + 1]]
            at = at[rows_in[at] > 1]
            if not len(at) or key[i] != true_key[i]:
                continue
            n = rows_in[at]
            held = owner_[np.repeat(begin[at], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            others, overlap = np.unique(held[held > i], return_counts=True)
            near = others[(100 * overlap >= percent * (size[i] + size[others] - overlap)) & (key[others] == true_key[others])]
            if len(near):
                all_ = np.unique(root[np.append(near, i)])
                if len(all_) > 1:
                    root[np.isin(root, all_)] = all_[0]
        at = np.flatnonzero(root != np.arange(len(sets)))
        return pa.table({"a": key[at], "b": key[root[at]]})

    # Small groups share a task's table, so that a table holds a few hundred rows, or one tile.
    buckets = groups.count() // BUCKET_ROWS + 1
    links = placed.withColumn("bucket", F.pmod("tile", F.lit(buckets))).groupBy("bucket").applyInArrow(linked, "a long, b long")
    roots = components(links)
    named = light.join(roots, light["set_key"] == roots["node"], "left").withColumn("group", F.coalesce("root", "set_key"))
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
