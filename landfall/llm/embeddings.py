"""Find near-duplicate vectors by cosine similarity, using a product-quantised index.

Each distinct vector is stored as PQ codes in its nearest inverted list. As a query, it probes enough
lists to reach the target recall, using a sketch of one byte per component. Distances from the sketch
to the list members' codes come from lookup tables. A pair is pruned only if its distance exceeds the
search radius by more than the known errors of the codes and sketch, so quantisation causes no false
negatives. Full vectors are shuffled only to tiles where they have a candidate match, which is then
verified with the exact cosine in double precision.

Large clusters of near-duplicates are covered by balls in which every pair is linked. Their link
counts come from a single aggregation, and members are compared only with vectors outside the ball.
Each ball counts as one vector when fitting the index, so it neither skews the lists nor increases
the number of probes.

Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Nor
are vectors of different dimensions. Ids only label the output, so they may be null or duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.balls import BallCover
from landfall.llm.bloom import BloomFilter
from landfall.llm.links import TILE_LINKS_SCHEMA, ContentNodes, summarise_tile
from landfall.llm.quantiser import ProductQuantiser, sketch, normalize_rows
from landfall.llm.sampling import uniform
from landfall.llm.texts import list_array, struct_array
from landfall.operators.frames import union_all
from landfall.runtime.scratch import materialize
from landfall.runtime.shipping import ship_package

SAMPLE_ROWS_PER_LIST = 8
QUERY_BATCH_SIZE = 128
# Upper bound on the single-precision rounding error in a distance between unit vectors.
ROUNDING_TOLERANCE = 2e-3

ENCODED_VECTOR_TYPE = "struct<bytes: binary, error: float>"
INDEX_SCHEMA = f"node bigint, weight bigint, probed array<int>, ball int, codes {ENCODED_VECTOR_TYPE}, sketch {ENCODED_VECTOR_TYPE}"
TILE_COLUMNS = ("list", "member_chunk", "query_chunk")
TILE_ASSIGNMENT_COLUMNS = (*TILE_COLUMNS, "is_member", "node", "ball")


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is invalid and cannot be linked."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    return F.when(
        is_valid, F.array(F.xxhash64(F.lit(1), vector), F.xxhash64(F.lit(2), vector))
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_scaled_float64(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two so that sums cannot overflow."""
    rows = _to_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))
    return np.ldexp(rows, -exponents)


def _pack_encoded_vectors(rows: np.ndarray, errors: np.ndarray) -> pa.StructArray:
    return struct_array(
        bytes=pa.array([row.tobytes() for row in rows], pa.binary()), error=errors
    )


def _concat_bytes(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8)


def _iter_comparison_batches(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield member indices, query indices and a mask of pairs to compare, for each query batch.

    The mask excludes self-pairs and pairs within the same ball.
    """
    is_member = tile["is_member"].to_numpy()
    balls = tile["ball"].to_numpy()
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    cliques = np.where(balls < 0, tile["node"].to_numpy(), ~balls)
    if len(members):
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_batch = queries[start : start + QUERY_BATCH_SIZE]
            yield members, query_batch, cliques[members, None] != cliques[query_batch]


def _select_candidates(
    tile: pa.Table, quantiser: ProductQuantiser, threshold: float
) -> pa.Table:
    """Return ``TILE_ASSIGNMENT_COLUMNS`` for members and queries with a PQ candidate in the tile."""
    list_id = tile["list"][0].as_py()
    errors = tile["error"].to_numpy()
    codes = _concat_bytes(tile["bytes"].filter(tile["is_member"])).reshape(
        -1, len(quantiser.codebooks)
    )
    radius = math.sqrt(2 - 2 * threshold) + ROUNDING_TOLERANCE
    is_candidate = np.zeros(len(tile), bool)
    for members, queries, pair_mask in _iter_comparison_batches(tile):
        sketches = (
            _concat_bytes(tile["bytes"].take(queries))
            .view(np.int8)
            .reshape(len(queries), -1)
        )
        distances = quantiser.squared_distances(
            normalize_rows(sketches), list_id, codes
        )
        is_near = pair_mask & (
            distances <= (radius + errors[members, None] + errors[queries]) ** 2
        )
        is_candidate[members] |= is_near.any(axis=1)
        is_candidate[queries] = is_near.any(axis=0)
    return tile.select(TILE_ASSIGNMENT_COLUMNS).filter(is_candidate)


def _iter_linked_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of member and query indices for the candidates that meet the cosine threshold.

    If two vectors probe each other's lists, the pair is emitted only for the query with the smaller
    node id.
    """
    nodes = tile["node"].to_numpy()
    probed = _to_matrix(tile["probed"])
    vectors = _to_scaled_float64(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    for members, queries, pair_mask in _iter_comparison_batches(tile):
        cosines = (
            vectors[members]
            @ vectors[queries].T
            / np.outer(norms[members], norms[queries])
        )
        row, column = np.nonzero(pair_mask & (cosines >= threshold))
        matched_members = members[row]
        matched_queries = queries[column]
        is_mutual = (probed[matched_members] == probed[matched_queries, :1]).any(axis=1)
        should_emit = ~is_mutual | (nodes[matched_queries] < nodes[matched_members])
        yield matched_members[should_emit], matched_queries[should_emit]


def _build_ball_links(index: DataFrame) -> DataFrame:
    """Return ``TILE_LINKS_SCHEMA`` rows for links within balls. At most ``MAX_BALLS`` balls exist."""
    ball_members = index.filter("ball >= 0")
    balls = ball_members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    links = ball_members.join(F.broadcast(balls), "ball").filter("total > weight")
    return links.selectExpr("node", "root", "total - weight AS links")


@dataclass(frozen=True)
class CosineJoin:
    """A self-join linking vectors whose cosine is at least ``threshold``, with no false positives.

    ``recall`` is the target fraction of links to find, both for pairs exactly at the threshold and
    for pairs in the sample. The index is fitted on at most ``max_sample`` vectors, but every vector
    is indexed. Each task compares about ``chunk_rows`` list members with four times as many queries.
    """

    threshold: float = 0.9
    recall: float = 0.98
    max_sample: int = 32_768
    chunk_rows: int = 1024
    seed: int = 0
    vec_id: str = "vec_id"
    vector: str = "embedding"

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.recall <= 1:
            raise ValueError("threshold and recall must be above 0 and at most 1")

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return the id, ``n_links``, ``component_id`` and ``kept`` for every row.

        ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the
        connected component, and ``kept`` is true if the row has that id. Other columns are ignored,
        and empty input produces an empty result.
        """
        spark = vectors.sparkSession
        ship_package(spark)
        rows = vectors.select(
            F.col(self.vec_id).alias("id"), F.col(self.vector).alias("vector")
        )
        contents = ContentNodes.of(
            rows.withColumn("digest", _hash_vector(F.col("vector")))
        )
        nodes = contents.nodes.join(
            contents.rows.selectExpr("row AS node", "vector"), "node"
        )
        nodes = materialize(nodes.withColumn("width", F.size("vector")), "vectors")

        dim_counts = nodes.groupBy("width").count().filter("count > 1").collect()
        links = [
            self._search(nodes.filter(F.col("width") == dim), n)
            for dim, n in dim_counts
        ]
        empty_links = spark.createDataFrame([], TILE_LINKS_SCHEMA).limit(0)
        return contents.grouped(union_all([empty_links, *links])).select(
            F.col("id").alias(self.vec_id),
            "n_links",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )

    def _fit(
        self, nodes: DataFrame, num_nodes: int
    ) -> tuple[BallCover, ProductQuantiser]:
        sample_key = uniform(F.xxhash64(F.lit(self.seed), "digest"))
        sample_df = nodes.select("vector", sample_key.alias("draw"))
        sample_df = sample_df.filter(F.col("draw") < self.max_sample / num_nodes)
        sample = _to_scaled_float64(
            sample_df.orderBy("draw").limit(self.max_sample).toArrow()["vector"]
        )
        balls = BallCover.fit(sample, self.threshold)
        training_vectors = normalize_rows(balls.thinned(sample))
        num_lists = max(
            1, min(math.isqrt(num_nodes), len(training_vectors) // SAMPLE_ROWS_PER_LIST)
        )
        quantiser = ProductQuantiser.fit(
            training_vectors, num_lists, self.threshold, self.recall, self.seed
        )
        links = balls.other_links(
            sample, self.threshold, np.random.default_rng(self.seed)
        )
        return balls, quantiser.reaching(*links, self.recall)

    def _search(self, nodes: DataFrame, num_nodes: int) -> DataFrame:
        """Return ``TILE_LINKS_SCHEMA`` rows for ``num_nodes`` nodes of the same vector dimension."""
        (balls, quantiser), threshold = self._fit(nodes, num_nodes), self.threshold

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _to_scaled_float64(batch["vector"])
                unit_vectors = normalize_rows(vectors)
                probed, codes, errors = quantiser.encode(unit_vectors)
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "weight": batch["weight"],
                        "probed": list_array(
                            probed.ravel(), np.full(len(probed), probed.shape[1])
                        ),
                        "ball": balls.holding(vectors),
                        "codes": _pack_encoded_vectors(codes, errors),
                        "sketch": _pack_encoded_vectors(*sketch(unit_vectors)),
                    }
                )

        def filter_candidates(tile: pa.Table) -> pa.Table:
            return _select_candidates(tile, quantiser, threshold)

        def rerank(tile: pa.Table) -> pa.Table:
            pairs = _iter_linked_pairs(tile, threshold)
            return summarise_tile(
                tile["node"].to_numpy(), tile["weight"].to_numpy(), pairs
            )

        nodes = nodes.select("node", "weight", "vector")
        index = materialize(nodes.mapInArrow(encode, INDEX_SCHEMA), "vector-index")
        encoded_vector = F.expr("if(is_member, codes, sketch)")
        tiles = (
            self._tiles(index)
            .withColumn("side", encoded_vector)
            .select(*TILE_ASSIGNMENT_COLUMNS, "side.*")
        )
        candidates = tiles.groupBy(*TILE_COLUMNS).applyInArrow(
            filter_candidates, tiles.select(*TILE_ASSIGNMENT_COLUMNS).schema
        )
        candidates = materialize(candidates, "shortlist")

        key = F.xxhash64("node")
        candidate_filter = BloomFilter.of(candidates, key)
        for details in (index.select("node", "probed"), nodes):
            candidate_details, _ = candidate_filter.split(details, key)
            candidates = candidates.join(candidate_details, "node")
        return (
            candidates.groupBy(*TILE_COLUMNS)
            .applyInArrow(rerank, TILE_LINKS_SCHEMA)
            .union(_build_ball_links(index))
        )

    def _tiles(self, index: DataFrame) -> DataFrame:
        """Split each list's members and queries into chunks, and pair the chunks into tiles.

        This handles skew: even a list holding a third of all vectors is spread over many tasks. A
        list's ``main`` ball occupies the last chunks on both sides, which are paired only with the
        ``rest`` chunks. The broadcast table of lists has fewer rows than the sample.
        """
        probes = index.selectExpr("*", "posexplode(probed) AS (turn, list)")
        ball_counts = probes.groupBy("list", "ball").agg(
            F.count_if(F.col("turn") == 0).alias("member"), F.count("*").alias("query")
        )
        has_ball_members = F.expr("ball >= 0 AND member > 0")
        main_ball = F.max(F.when(has_ball_members, F.struct("member", "query", "ball")))
        chunk_counts = []
        for side, chunk_size in (
            ("member", self.chunk_rows),
            ("query", 4 * self.chunk_rows),
        ):
            main_count = F.coalesce(main_ball[side], F.lit(0))
            chunk_counts.append(F.ceil(main_count / chunk_size).alias(f"{side}_main"))
            chunk_counts.append(
                F.ceil((F.sum(side) - main_count) / chunk_size).alias(f"{side}_rest")
            )
        lists = ball_counts.groupBy("list").agg(
            main_ball["ball"].alias("main"), *chunk_counts
        )
        probes = probes.join(F.broadcast(lists), "list").withColumn(
            "draw", F.xxhash64("node")
        )

        def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
            chunk = f"if(ball = main, {side}_rest + pmod(draw, {side}_main), pmod(draw, {side}_rest))"
            num_other_chunks = (
                f"{other_side}_rest + if(ball = main, 0, {other_side}_main)"
            )
            return rows.filter(f"{num_other_chunks} > 0").selectExpr(
                *index.columns,
                "list",
                f"{side == 'member'} AS is_member",
                f"{chunk} AS {side}_chunk",
                f"explode(sequence(0, {num_other_chunks} - 1)) AS {other_side}_chunk",
            )

        members = assign_tiles(probes.filter("turn = 0"), "member", "query")
        return members.unionByName(assign_tiles(probes, "query", "member"))
