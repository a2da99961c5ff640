"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no further work.
2. Each node is assigned to one bucket per band, and the node with the smallest document id is the bucket's hub. Each
   node is compared only with the first of its hubs by document id, so there are fewer edges than nodes. Edges are
   verified on the full shingle sets and then grouped into connected components.
3. Nodes that share a bucket, were not compared and remain in different components are re-bucketed by each of their
   rarest shingles. This prefix filtering guarantees that any matching pair shares a bucket (Xiao et al., 2008), while
   pruning pairs that only have a passage in common.
4. Star edges are generated for these buckets too. A hub is removed once it has been compared with its whole bucket,
   and new hubs are selected until no bucket spans multiple components. No match between nodes that share a band is lost.

All joins on buckets, hubs, shingles and components go through `LookupTable`, which salts hot keys.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.execution import materialize
from coachline.llm.components import connected_components
from coachline.llm.learning import lottery
from coachline.llm.minhash import SKETCH_SCHEMA, MinHasher
from coachline.llm.tables import repeat_rows, row_key
from coachline.llm.texts import apply_text_udf
from coachline.operators.joins import LookupTable

_FIRST_HUBS = 16
_HUB_GROWTH = 8


class NearDuplicates:
    """Group ``documents`` (``doc_id``, ``text``) connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``words`` words, with A-Z lower-cased. A shorter text is
    one shingle. A null text or one without words has an empty set and matches nothing. Every row is a document:
    repeated rows are duplicates, rows that share an id are distinguished by text, and null ids sort last.
    Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        bands: int = 40,
        rows: int = 6,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold is a similarity above 0 and up to 1.")
        self._documents = documents
        self._key = row_key("text")
        self._hasher = MinHasher(words, bands, rows)
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        sketch = apply_text_udf(self._hasher.sketches, "text", SKETCH_SCHEMA).alias(
            "sketch"
        )
        self._sketches = materialize(
            documents.select(self._key.alias("key"), sketch).select("key", "sketch.*")
        )
        nodes = (
            self._sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                _min_document_key().alias("key"),
                F.count("*").alias("rows"),
                F.first("buckets").alias("buckets"),
            )
        )
        nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
        self._firsts = _firsts(nodes, self._components(nodes))

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``."""
        component_id = F.coalesce("first", "key")["id"]
        return self._firsts.join(
            self._sketches.drop("buckets"), "left", ["key"]
        ).select(
            F.col("key.id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("key.id")).alias("kept"),
        )

    def documents(self) -> DataFrame:
        """Return the deduplicated input with all columns: the first row of each group and every row without words."""
        retained = self._firsts.join(
            self._sketches.drop("buckets"), "left", ["key"]
        ).filter("coalesce(first, key) = key")
        counts = retained.groupBy("key", "size").agg(F.count("*").alias("rows"))
        return repeat_rows(
            self._documents,
            self._key,
            counts.withColumn("copies", F.expr("if(size > 0, 1, rows)")),
        )

    def _components(self, nodes: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for every node connected to a node with a smaller id."""
        members = nodes.select(
            "node",
            F.coalesce("key.id", F.lit(0)).alias("id"),
            F.explode("buckets").alias("bucket"),
        )
        hubs = members.groupBy("bucket").agg(
            F.min_by("node", "id").alias("hub"),
            F.min("id").alias("hub_id"),
            F.count("*").alias("members"),
        )
        hubs = LookupTable(hubs.filter("members > 1").drop("members"), ["bucket"])
        first_hub = F.first("hub").over(
            Window.partitionBy("node").orderBy("hub_id", "hub")
        )
        candidates = materialize(
            hubs.join(members.drop("id"))
            .filter("hub != node")
            .withColumn("met", first_hub)
        )
        edges = materialize(
            candidates.filter("hub = met").select("hub", "node").distinct()
        )
        endpoints = candidates.select(
            F.explode(F.array("hub", "node")).alias("node")
        ).distinct()
        shingle_sets = self._shingle_sets(nodes.join(endpoints, "node"))
        components = connected_components(self._confirmed(edges, shingle_sets))
        # Keep a hub in its bucket only if some member has not been compared with it.
        remaining = candidates.selectExpr(
            "bucket", "explode(IF(hub = met, array(node), array(node, hub))) AS node"
        )
        remaining = materialize(_assign_components(remaining.distinct(), components))
        unresolved_buckets = LookupTable(
            _find_cross_component_buckets(remaining), ["bucket"]
        )
        if unresolved_buckets.is_empty:
            return components
        unresolved_nodes = LookupTable(
            unresolved_buckets.join(remaining).select("node", "component").distinct(),
            ["node"],
        )
        shingle_sets = LookupTable(
            unresolved_nodes.join(shingle_sets.table, row_id=["node"]),
            ["node"],
            broadcast_share=0,
        )
        return self._settled(
            self._rare_shingles(shingle_sets.table), shingle_sets, components
        )

    def _shingle_sets(self, nodes: DataFrame) -> LookupTable:
        """Build a lookup of each node's full ``shingles``. Never broadcast: it is large and grows with the corpus."""
        node_lookup = LookupTable(nodes.select("node", "key"), ["key"])
        texts = node_lookup.join(
            self._documents.select(self._key.alias("key"), "text")
        ).select("node", "text")
        shingles = apply_text_udf(
            self._hasher.shingle_sets, "text", "array<long>"
        ).alias("shingles")
        return LookupTable(
            texts.dropDuplicates(["node"]).select("node", shingles),
            ["node"],
            broadcast_share=0,
        )

    def _settled(
        self, members: DataFrame, shingle_sets: LookupTable, components: DataFrame
    ) -> DataFrame:
        """Merge ``components`` with more star edges until no `_rare_shingles` bucket spans multiple components.

        A bucket's hubs are its ``typical`` member and a growing sample of the members outside its largest component.
        """
        target_hub_count = _FIRST_HUBS
        while True:
            members = materialize(members)
            unresolved_buckets = _build_unresolved_bucket_lookup(members)
            if unresolved_buckets.is_empty:
                return components
            members = unresolved_buckets.join(members, row_id=["node"]).filter(
                "reach >= smallest"
            )
            is_sampled = (F.col("component") != F.col("leader")) & (
                lottery("node") * F.col("outsiders") < target_hub_count
            )
            is_hub = is_sampled | (F.col("node") == F.col("typical"))
            hubs = members.filter(is_hub).select(
                "bucket", F.struct("node", "component", "size", "reach").alias("hub")
            )
            edges = LookupTable(hubs, ["bucket"]).join(members, row_id=["node"])
            edges = edges.filter(
                "component != hub.component AND size <= hub.reach AND hub.size <= reach"
            )
            edges = (
                edges.filter(~is_hub | F.expr("hub.node < node"))
                .selectExpr("hub.node AS hub", "node")
                .distinct()
            )
            components = connected_components(
                self._confirmed(materialize(edges), shingle_sets).union(components)
            )
            members = _assign_components(
                members.filter(~is_hub).select("bucket", "node", "size", "reach"),
                components,
            )
            target_hub_count *= _HUB_GROWTH

    def _confirmed(self, edges: DataFrame, shingle_sets: LookupTable) -> DataFrame:
        """Return the (``hub``, ``node``) edges whose exact Jaccard similarity meets the threshold."""
        edges_by_hub = edges.select(
            F.col("hub").alias("node"), F.col("node").alias("tip")
        )
        with_hub = shingle_sets.join(edges_by_hub).selectExpr(
            "node AS hub", "tip AS node", "shingles AS hub_shingles"
        )
        pairs = shingle_sets.join(with_hub, row_id=["hub"])
        intersection_size = F.size(F.array_intersect("shingles", "hub_shingles")).cast(
            "long"
        )
        total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
        numerator, denominator = self._threshold.as_integer_ratio()
        return pairs.filter(
            (numerator + denominator) * intersection_size >= numerator * total_size
        ).select("hub", "node")

    def _rare_shingles(self, shingle_sets: DataFrame) -> DataFrame:
        """Apply prefix filtering: emit a ``bucket`` per shingle that could be the rarest a node shares with a match.

        Candidates are in other components, so the overlap is at most that shingle plus the more frequent shared ones.
        At threshold t, the combined size of two matching sets is at most ``(1 + t) / t`` times their overlap. This
        gives the node's ``reach`` in the bucket: the size of the largest set it could match.
        """
        with_size = shingle_sets.withColumn("size", F.size("shingles"))
        shingles = with_size.select(
            "node", "component", "size", F.explode("shingles").alias("bucket")
        )
        shared_shingles = LookupTable(
            _find_cross_component_buckets(shingles), ["bucket"], broadcast_share=0
        )
        max_overlap = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("uses"), "bucket")
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            shared_shingles.join(shingles, row_id=["node"])
            .withColumn("most", max_overlap)
            .filter(f"most * {denominator}L >= size * {numerator}L")
            .selectExpr(
                "bucket",
                "node",
                "component",
                "size",
                f"most * {numerator + denominator}L DIV {numerator} - size AS reach",
            )
        )


def _min_document_key() -> Column:
    return F.min_by("key", F.struct(F.isnull("key.id"), "key"))


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return (
        rows.join(components, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _find_cross_component_buckets(members: DataFrame) -> DataFrame:
    """Return each ``bucket`` that spans multiple components, with its row count as ``uses``."""
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    return (
        members.groupBy("bucket")
        .agg(F.count("*").alias("uses"), is_shared)
        .filter("is_shared")
        .drop("is_shared")
    )


def _build_unresolved_bucket_lookup(members: DataFrame) -> LookupTable:
    """Build a lookup of buckets that span multiple components. The ``typical`` member maximizes ``reach - size``."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max(F.struct(F.col("reach") - F.col("size"), "node")).alias("typical"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "members").alias("leader"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max("typical")["node"].alias("typical"),
    )
    return LookupTable(bucket_stats.filter("outsiders > 0"), ["bucket"])


def _firsts(nodes: DataFrame, components: DataFrame) -> LookupTable:
    """Map the ``digest`` of each set with exact or near duplicates to its group's smallest key, ``first``."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    grouped = (
        nodes.drop("buckets")
        .join(components.union(roots), "node", "left")
        .filter("root IS NOT NULL OR rows > 1")
    )
    grouped = materialize(
        grouped.select("digest", "key", F.coalesce("root", "node").alias("component"))
    )
    canonical_keys = LookupTable(
        grouped.groupBy("component").agg(_min_document_key().alias("first")),
        ["component"],
    )
    return LookupTable(
        canonical_keys.join(grouped, row_id=["digest"]).select("digest", "first"),
        ["digest"],
    )
