"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

1. Link exact duplicates to their smallest id, which represents them in later steps.
2. Merge LSH buckets with the same minimum id (the *pivot*) into one *neighbourhood*. Every
   candidate pair falls within a neighbourhood, and most repeats across bands are eliminated.
3. Hash-partition each neighbourhood into *blocks* of bounded size. A *tile* compares two blocks, or
   one block with itself: it prunes pairs by signature, then verifies the rest on their full text.
   It emits only enough edges to connect the matches, rather than every matching pair.
4. Compare each block with itself. This fully resolves single-block neighbourhoods and connects
   almost all members of a large near-duplicate cluster.
5. In multi-block neighbourhoods, filter out members that provably cannot gain an edge. Compare
   those still outside the largest component with all others, so no candidate pair is missed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.cluster import ConfigurableLimit
from riskframe.llm.batches import from_binary, map_slices, to_binary, to_list_array
from riskframe.llm.components import connected_components
from riskframe.llm.corpus import column, row_key, clean_text_column, join_results
from riskframe.llm.minhash import MinHash
from riskframe.llm.words import WHITESPACE_LOWER_TABLE, WordBatch
from riskframe.operators.joins import (
    lookup_join,
    materialize_with_size,
    compute_table_size,
)
from riskframe.sources.folders import ScratchSpace

# Upper bounds on the average number of documents and shingles per block.
BLOCK_DOCUMENTS = ConfigurableLimit("spark.riskframe.blockDocuments", 512)
BLOCK_SHINGLES = ConfigurableLimit("spark.riskframe.blockShingles", 400_000)

_SKETCH_SCHEMA = "key string, id long, digest binary, size long, buckets array<long>, signature binary"
_CANDIDATE_SCHEMA = (
    "tile string, slot long, key string, component long, partners binary"
)


def _compute_sketches(batch: pa.RecordBatch, minhash: MinHash) -> dict:
    sizes, buckets, signatures = minhash.sketch(batch["text"])
    row_offsets = np.arange(len(batch) + 1)
    return {
        **{name: batch[name] for name in ("key", "id", "digest")},
        "size": sizes,
        "buckets": to_list_array(buckets.ravel(), row_offsets * buckets.shape[1]),
        "signature": to_binary(signatures.ravel(), row_offsets * signatures.shape[1]),
    }


def _compute_shingles(batch: pa.RecordBatch, width: int) -> dict:
    words = WordBatch(batch["text"], WHITESPACE_LOWER_TABLE)
    shingle_starts, hashes = words.ngrams(width, keep_short=True)
    shingles = to_list_array(
        hashes.view(np.int64), np.searchsorted(shingle_starts, words.bounds)
    )
    return {"id": batch["id"], "component": batch["component"], "shingles": shingles}


def _prune_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return members of pairs that pass pruning, each with a bitmask of its candidates' slots.

    The ``asks`` column marks the probe side. Probe rows are paired with non-probe rows, or with
    each other if every row is on the probe side.
    """
    tile = tile.sort_by("key").combine_chunks()
    is_probe = tile["asks"].to_numpy()
    components = tile["component"].to_numpy()
    pair_mask = (
        np.tri(len(tile), k=-1, dtype=bool)
        if is_probe.all()
        else is_probe[:, None] & ~is_probe
    )
    pairs = np.argwhere(pair_mask & (components[:, None] != components))
    signatures, _ = from_binary(tile["signature"].chunk(0))
    pairs = minhash.survivors(signatures.reshape(len(tile), -1), pairs)
    is_candidate = np.zeros_like(pair_mask)
    is_candidate[tuple(pairs.T)] = True
    slots = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    masks = [mask.tobytes() for mask in np.packbits(is_candidate[slots], axis=1)]
    members = tile.select(["tile", "key", "component"]).take(slots)
    members = members.add_column(1, "slot", pa.array(slots))
    return members.append_column("partners", pa.array(masks, pa.binary()))


def _verify_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges for candidates that pass the exact Jaccard check, skipping connected pairs."""
    words = WordBatch(tile["text"].combine_chunks(), WHITESPACE_LOWER_TABLE)
    shingle_sets = words.ngram_sets(minhash.shingle_words)
    ids = tile["id"].to_pylist()
    slots = tile["slot"].to_numpy()
    components = tile["component"].to_numpy().copy()
    in_probe_set = np.zeros(len(words), bool)
    edges = []
    for i, mask in enumerate(tile["partners"].to_pylist()):
        is_candidate = np.unpackbits(np.frombuffer(mask, np.uint8))[slots]
        in_probe_set[shingle_sets[i]] = True
        for j in np.flatnonzero(is_candidate & (components != components[i])):
            if components[j] != components[i] and minhash.is_alike(
                np.count_nonzero(in_probe_set[shingle_sets[j]]),
                len(shingle_sets[i]),
                len(shingle_sets[j]),
            ):
                edges.append(sorted([ids[i], ids[j]]))
                components[components == components[j]] = components[i]
        in_probe_set[shingle_sets[i]] = False
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["low", "high"])


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Near-duplicate search over distinct texts. Member rows hold pivot, id, size and component."""

    texts: DataFrame
    sketches: DataFrame
    minhash: MinHash
    scratch: ScratchSpace

    def components(self, known_edges: DataFrame) -> DataFrame:
        members = self.scratch.store(self._neighbourhoods())
        large_neighbourhoods = members.groupBy("pivot").agg(
            self._n_blocks().alias("n_blocks")
        )
        large_neighbourhoods = materialize_with_size(
            large_neighbourhoods.filter("n_blocks > 1")
        )
        block_id = F.pmod(F.xxhash64("id", "pivot"), F.coalesce("n_blocks", F.lit(1)))
        tile_id = F.concat_ws(":", "pivot", block_id)
        tiles = lookup_join(
            members, large_neighbourhoods, ["pivot"], "left"
        ).withColumns({"tile": tile_id, "asks": F.lit(True), "component": F.col("id")})
        components_df = connected_components(
            known_edges.union(self._links(tiles)), self.scratch
        )
        if large_neighbourhoods.n_rows == 0:
            return components_df

        unresolved_df = lookup_join(
            members, large_neighbourhoods, ["pivot"], "left_semi"
        ).join(components_df, "id", "left")
        unresolved_df = self.scratch.store(
            unresolved_df.withColumn("component", F.coalesce("component", "id"))
        )
        edges = self._links(self._outsider_tiles(self._still_linkable(unresolved_df)))
        if edges.isEmpty():
            return components_df
        return connected_components(
            edges.union(components_df.select("component", "id")), self.scratch
        )

    def _neighbourhoods(self) -> DataFrame:
        buckets_df = self.sketches.select("id", F.explode("buckets").alias("bucket"))
        bucket_stats = buckets_df.groupBy("bucket").agg(
            F.min("id").alias("pivot"), F.count("*").alias("n")
        )
        pivots = lookup_join(
            buckets_df, bucket_stats.filter("n > 1").drop("n"), ["bucket"]
        )
        signatures = self.sketches.select("id", "key", "size", "signature")
        return pivots.select("pivot", "id").distinct().join(signatures, "id")

    def _n_blocks(self, condition: Column | bool = True) -> Column:
        """Return an aggregate for the number of blocks needed by rows matching ``condition``."""
        spark = self.texts.sparkSession
        shingle_load = F.col("size") / BLOCK_SHINGLES.of(spark)
        load = F.greatest(
            F.lit(1 / BLOCK_DOCUMENTS.of(spark)), F.least(shingle_load, F.lit(1))
        )
        return F.ceil(F.sum(F.when(F.lit(condition), load).otherwise(0)))

    def _with_texts(self, df: DataFrame) -> DataFrame:
        matched_texts = lookup_join(
            self.texts, df.select("key").distinct(), ["key"], "left_semi"
        )
        return df.drop("id").join(matched_texts.distinct(), "key")

    def _links(self, tiles: DataFrame) -> DataFrame:
        minhash = self.minhash
        signatures_by_tile = tiles.select(
            "tile", "key", "component", "asks", "signature"
        ).groupBy("tile")
        candidates = signatures_by_tile.applyInArrow(
            lambda tile: _prune_tile(tile, minhash), _CANDIDATE_SCHEMA
        )
        texts_by_tile = self._with_texts(self.scratch.store(candidates)).groupBy("tile")
        edges = texts_by_tile.applyInArrow(
            lambda tile: _verify_tile(tile, minhash), "low long, high long"
        )
        return self.scratch.store(edges)

    def _still_linkable(self, members: DataFrame) -> DataFrame:
        """Filter out members that cannot match any member of another component.

        Members of different components can only share shingles that occur in multiple components,
        which bounds their intersection size. This eliminates neighbourhoods formed solely by a
        widely repeated passage.
        """
        texts = self._with_texts(members.select("key", "component").distinct())
        shingle_fn = partial(_compute_shingles, width=self.minhash.shingle_words)
        shingle_sets = map_slices(
            texts, shingle_fn, "id long, component long, shingles array<long>"
        )
        shingles_df = self.scratch.store(shingle_sets).select(
            "id", "component", F.explode(F.array_distinct("shingles")).alias("shingle")
        )
        spans_components = F.expr("min(component) < max(component) AS crosses")
        shingle_flags = shingles_df.groupBy("shingle").agg(spans_components)
        shared_shingles = lookup_join(
            shingles_df, shingle_flags.filter("crosses"), ["shingle"], "left_semi"
        )
        candidates = members.join(
            shared_shingles.groupBy("id").agg(F.count("*").alias("shared")), "id"
        )
        max_overlap = F.col("shared")
        size = F.col("size")
        is_similar = self.minhash.is_alike
        candidates = self.scratch.store(
            candidates.filter(is_similar(max_overlap, size, max_overlap))
        )
        min_sizes = candidates.groupBy("pivot").agg(F.min("size").alias("smallest"))
        with_min_size = lookup_join(candidates, min_sizes, ["pivot"])
        return with_min_size.filter(is_similar(max_overlap, size, F.col("smallest")))

    def _outsider_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing members outside a neighbourhood's largest component with all others.

        Blocks outside the largest component are numbered first, and each is paired with itself and
        every higher-numbered block.
        """
        component_sizes = members.groupBy("pivot", "component").count()
        largest = F.max(F.struct("count", "component")).component.alias("main")
        main_components = (
            component_sizes.groupBy("pivot")
            .agg(largest, F.count("*").alias("n"))
            .filter("n > 1")
        )
        members = self.scratch.store(lookup_join(members, main_components, ["pivot"]))
        outside_main = F.col("component") != F.col("main")
        block_counts = members.groupBy("pivot").agg(
            self._n_blocks(outside_main).alias("n_outer"),
            self._n_blocks(~outside_main).alias("n_inner"),
        )
        id_hash = F.xxhash64("id")
        n_outer = F.col("n_outer")
        n_inner = F.col("n_inner")
        block_id = F.when(outside_main, F.pmod(id_hash, n_outer)).otherwise(
            n_outer + F.pmod(id_hash, n_inner)
        )
        n_paired_blocks = n_outer + F.when(outside_main, n_inner).otherwise(0)
        block_pairs = lookup_join(members, block_counts, ["pivot"]).select(
            "*",
            block_id.alias("own"),
            F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("met"),
        )
        tile_id = F.concat_ws(
            ":", "pivot", F.least("own", "met"), F.greatest("own", "met")
        )
        return block_pairs.withColumns(
            {"tile": tile_id, "asks": F.col("own") <= F.col("met")}
        )


def _find_duplicate_groups(
    texts: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return the id, shingle set size, row count and component for each ``key`` in ``texts``."""
    hashed_df = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sketches = scratch.store(
        map_slices(
            hashed_df, partial(_compute_sketches, minhash=minhash), _SKETCH_SCHEMA
        )
    )
    eligible_df = sketches.filter("size > 0 AND id IS NOT NULL")
    digest_stats = eligible_df.groupBy("digest").agg(
        F.min("id").alias("low"), F.count("*").alias("n")
    )
    with_min_id = lookup_join(
        eligible_df, digest_stats.filter("n > 1").drop("n"), ["digest"], "left"
    )
    exact_match_edges = scratch.store(
        with_min_id.filter("low < id").selectExpr("low", "id AS high")
    )
    deduped_df = with_min_id.filter("low IS NULL").union(
        with_min_id.filter("low = id").distinct()
    )
    components_df = _NearDuplicateSearch(
        texts, deduped_df, minhash, scratch
    ).components(exact_match_edges)
    row_counts = sketches.groupBy("key", "id", "size").agg(F.count("*").alias("n_rows"))
    component_id = F.coalesce("component", "id")
    return row_counts.join(components_df, "id", "left").withColumn(
        "component", component_id
    )


def _build_keyed_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[Column, DataFrame]:
    text = clean_text_column(text_column)
    key = row_key(id_column, text)
    doc_id = column(id_column).cast("long")
    return key, docs.select(key.alias("key"), doc_id.alias("id"), text.alias("text"))


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Ids must be integers. Text is tokenized on ASCII whitespace with A-Z lowercased, and a text
    shorter than the shingle width forms one shingle. Documents are linked if the exact Jaccard
    similarity of their shingle sets is at or above the threshold. ``component_id`` is the smallest
    id in the connected component, and that document is marked as ``kept``.

    Texts that are null or contain no words are never linked. Neither are rows with a null id, which
    are kept with a null ``component_id``. Rows with the same id belong to the same component.
    """
    key, texts = _build_keyed_texts(docs, id_column, text_column)
    with ScratchSpace(docs.sparkSession) as scratch:
        groups = scratch.keep(_find_duplicate_groups(texts, minhash, scratch))

    def build_output_columns(group: Column) -> dict[str, Column]:
        is_canonical = group.component.eqNullSafe(group.id)
        return {
            "n_shingles": group["size"],
            "component_id": group.component,
            "kept": is_canonical,
        }

    return join_results(docs, key, groups, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows that ``group_near_duplicates`` keeps, one per id and text."""
    key, texts = _build_keyed_texts(docs, id_column, text_column)
    with ScratchSpace(docs.sparkSession) as scratch:
        groups = _find_duplicate_groups(texts, minhash, scratch).withColumn(
            "kept", F.expr("id <=> component")
        )
        duplicate_keys = materialize_with_size(
            groups.filter("NOT kept OR n_rows > 1").select("key", "kept")
        )
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduped_df = lookup_join(keyed_df, duplicate_keys, ["key"], "left_anti")
    repeated_canonical_keys = compute_table_size(duplicate_keys.rows.filter("kept"))
    if repeated_canonical_keys.n_rows:
        repeated_df = lookup_join(
            keyed_df, repeated_canonical_keys, ["key"], "left_semi"
        )
        deduped_df = deduped_df.union(repeated_df.dropDuplicates(["key"]))
    return deduped_df.select("row.*")
