"""Market segmentation: feature encoding, k-means clustering and 2D projection of postings."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    mode,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from jobloom.functions.columns import nested_literal, string_array_literal
from jobloom.operators.encoding import (
    compute_fill_values,
    indicator_labels,
    scales,
    standardize,
    impute_nulls,
)
from jobloom.operators.feature_space import FeatureSpace
from jobloom.operators.joins import join_group_stats, look_up
from jobloom.operators.kmeans import Clustering, k_means
from jobloom.operators.linear import LinearMap, principal_components
from jobloom.operators.neighbour_graph import (
    feature_keys,
    neighbour_graph,
    with_islands,
    within_reach,
)
from jobloom.operators.neighbour_layout import compute_neighbour_layout
from jobloom.operators.ranking import top_per_group
from jobloom.plans.market import NUMERIC_FEATURES
from jobloom.scratch import checkpoint
from jobloom.session import run_concurrently

TEXT_FEATURES = (
    "job_title_group",
    "level",
    "location",
    "company_type",
    "remote_option",
    "main_language",
    "main_framework",
    "skill_domain",
)
# Features summarised in each cluster's profile.
PROFILE_FEATURES = (
    "experience_years",
    "skills_count",
    "requires_english",
    "has_ai",
    "has_devops",
    "has_frontend",
    "has_backend",
)
NEIGHBOURS = 10
# Groups closer than this are merged into one connected component (island). One differing categorical feature
# gives a distance of 1.41; two, or one differing flag, give at least 2.
ISLAND_SEPARATION = 1.9


def _cluster_name() -> Column:
    """Return an aggregate that names a cluster after its most frequent skill domain."""
    return mode("skill_domain", deterministic=True).alias("cluster_name")


def _point_key() -> Column:
    """Return a hash of the unstandardised features that identifies each distinct point."""
    return xxhash64("labels", *NUMERIC_FEATURES).alias("identity")


@dataclass(frozen=True)
class SegmentModel:
    """A model for assigning new postings to clusters: encoding parameters, plus names and centroids by cluster id."""

    fills: Mapping[str, str | float]
    scales: Mapping[str, Sequence[float | None]]
    space: FeatureSpace
    names: Sequence[str]
    centres: Sequence[Sequence[float]]

    def to_json(self) -> str:
        """Serialise the model as human-readable JSON."""
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> SegmentModel:
        """Deserialise a model written by ``to_json``."""
        payload = json.loads(text)
        return cls(**payload | {"space": FeatureSpace(**payload["space"])})

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each posting's role family and skill domain, with its nearest cluster's id, name and squared_distance.

        Ties go to the smaller id. Unseen categories set no indicator. The result is empty if there are no clusters.
        """
        centroids = np.array(self.centres or np.zeros((1, len(self.space))))
        is_indicator = np.arange(len(self.space)) < len(self.space.indicators)
        unseen_count = (
            size("labels")
            - self.space.linear_map(is_indicator[:, None].astype(float), np.zeros(1))[0]
        )
        imputed = impute_nulls(
            features.withColumn("stated_role", col("job_title_group")), self.fills
        )
        points = imputed.withColumns(
            {
                "labels": indicator_labels(TEXT_FEATURES),
                "numbers": standardize(self.scales),
            }
        )
        return (
            Clustering(self.space, centroids, centroids)
            .assign(points.filter(lit(bool(self.names))))
            .select(
                "job_id",
                col("stated_role").alias("job_title_group"),
                "skill_domain",
                col("cluster").alias("cluster_id"),
                get(string_array_literal(self.names), "cluster").alias("cluster_name"),
                greatest(col("squared_distance") - unseen_count, lit(0.0)).alias(
                    "squared_distance"
                ),
            )
        )


class Segmentation:
    """Segmentation pipeline for postings with features. Each stage is computed lazily and cached."""

    def __init__(
        self, features: DataFrame, clusters: int = 4, starts: int = 20, seed: int = 42
    ):
        self._features = checkpoint(
            features.select("job_id", *TEXT_FEATURES, *NUMERIC_FEATURES)
        )
        self._clusters = clusters
        self._starts = starts
        self._seed = seed

    @cached_property
    def _fills(self) -> dict[str, str | float]:
        return compute_fill_values(self._features, TEXT_FEATURES, ["experience_years"])

    @cached_property
    def _filled(self) -> DataFrame:
        original_values = {
            "traits": struct(*PROFILE_FEATURES),
            "stated_role": col("job_title_group"),
        }
        return impute_nulls(self._features.withColumns(original_values), self._fills)

    @cached_property
    def _numbers(self) -> dict[str, list[float | None]]:
        return scales(self._filled, NUMERIC_FEATURES)

    @cached_property
    def _points(self) -> DataFrame:
        scaled_values = standardize(self._numbers)
        return self._filled.withColumns(
            {"labels": indicator_labels(TEXT_FEATURES), "numbers": scaled_values}
        )

    @cached_property
    def _different_points(self) -> DataFrame:
        """Distinct points weighted by count. Features are coarse, so large tables have far fewer points than rows."""
        return checkpoint(
            self._points.groupBy(_point_key(), "labels", "numbers").agg(
                count("*").alias("weight")
            )
        )

    @cached_property
    def _space(self) -> FeatureSpace:
        return FeatureSpace.of(self._different_points, list(self._numbers))

    @cached_property
    def _flags(self) -> list[Column]:
        indexed_names = enumerate(self._numbers)
        return [
            get("numbers", index)
            for index, name in indexed_names
            if name.startswith(("has_", "requires_"))
        ]

    @cached_property
    def _sort_keys(self) -> list[Column]:
        return feature_keys(self._flags, len(TEXT_FEATURES))

    @cached_property
    def _clustering(self) -> Clustering:
        return k_means(
            self._different_points,
            self._space,
            self._clusters,
            self._starts,
            self._seed,
        )

    @cached_property
    def _clustered(self) -> DataFrame:
        """The points with their squared_distance and cluster_id, with clusters numbered by descending size."""
        assigned = checkpoint(
            self._clustering.assign(
                self._points.select(
                    "job_id", "skill_domain", "traits", "labels", "numbers"
                )
            )
        )
        sizes = (
            assigned.groupBy("cluster")
            .agg(-count("*"), F.min("job_id"))
            .take(self._clusters)
        )
        clusters_by_size = [
            cluster for cluster, *_ in sorted(sizes, key=lambda row: row[1:])
        ]
        cluster_id = (
            array_position(
                nested_literal(clusters_by_size, "array<int>"), col("cluster")
            )
            - 1
        )
        return assigned.withColumn("cluster_id", cluster_id.cast("int"))

    @cached_property
    def _plane(self) -> LinearMap:
        return principal_components(self._different_points, self._space, 2)

    def _on_plane(self, points: DataFrame) -> DataFrame:
        projected = points.withColumn("scores", self._space.linear_map(*self._plane))
        return projected.withColumns({"x": get("scores", 0), "y": get("scores", 1)})

    def fit(self) -> None:
        """Fit k-means and PCA concurrently, for callers that need both."""
        # Both tasks depend on the feature space, so compute and cache it first.
        _ = self._space
        run_concurrently(
            self._features.sparkSession, lambda: self._clustered, lambda: self._plane
        )

    def imputed(self) -> DataFrame:
        """Return job_id and the features, with nulls imputed using the mode or median."""
        return self._filled.drop("traits", "stated_role")

    def encoded(self) -> DataFrame:
        """Return the encoded features in long format (job_id, feature, value), omitting indicators that are 0."""
        names = concat("labels", string_array_literal(self._numbers)).alias("feature")
        values = concat(array_repeat(lit(1.0), size("labels")), "numbers").alias(
            "value"
        )
        return self._points.select("job_id", inline(arrays_zip(names, values)))

    def assignments(self) -> DataFrame:
        """Return each posting's cluster_id and its squared_distance to that cluster's centroid."""
        return self._clustered.select("job_id", "cluster_id", "squared_distance")

    def silhouettes(self) -> DataFrame:
        """Return each posting's silhouette score (-1 to 1), its nearest other cluster and its cluster's mean score.

        The mean squared distance to a cluster's postings equals the squared distance to its centroid plus its
        variance, so no pairwise distances are needed. With a single cluster, all three values are null.
        """
        aggregates = count("*").alias("size"), avg("squared_distance").alias("scatter")
        stats = self._clustered.groupBy("cluster", "cluster_id").agg(*aggregates)
        clusters = nested_literal(
            [row.asDict() for row in stats.take(self._clusters)],
            f"array<{stats.schema.simpleString()}>",
        )

        def distance_to(cluster: Column) -> Column:
            mean = get("to_means", cluster["cluster"]) + cluster["scatter"]
            return struct(
                F.round(mean, 9),
                cluster["cluster_id"].alias("cluster_id"),
                mean.alias("mean"),
            )

        own_cluster = get(
            F.filter(clusters, lambda cluster: cluster["cluster"] == col("cluster")), 0
        )
        other_clusters = F.filter(
            clusters, lambda cluster: cluster["cluster"] != col("cluster")
        )
        intra_dist = col("inside")
        inter_dist = col("neighbour.mean")
        silhouette = coalesce(
            try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)),
            lit(0.0),
        )
        scored = self._clustered.withColumns(
            {
                "inside": try_divide(
                    distance_to(own_cluster)["mean"] * own_cluster["size"],
                    own_cluster["size"] - 1,
                ),
                "neighbour": array_min(transform(other_clusters, distance_to)),
            }
        ).select(
            "job_id",
            "cluster_id",
            col("neighbour.cluster_id").alias("neighbour_cluster"),
            when(inter_dist.isNotNull(), silhouette).alias("silhouette"),
        )
        means = [
            mean
            for _, mean in sorted(
                scored.groupBy("cluster_id").avg("silhouette").take(self._clusters)
            )
        ]
        return scored.withColumn(
            "cluster_silhouette",
            get(nested_literal(means, "array<double>"), "cluster_id"),
        )

    def neighbour_map(self) -> DataFrame:
        """Return each posting's role family, skill domain and x, y in a neighbour-preserving 2D embedding."""
        # Sort by skill domain (the last label), then by the flags, which contribute most to distance within a domain.
        order_by = [element_at("labels", -1), *self._flags[::-1], "labels", "numbers"]
        points = self._different_points
        components = with_islands(
            points,
            self._space,
            NEIGHBOURS,
            ISLAND_SEPARATION,
            self._seed,
            self._sort_keys,
        )
        coordinates = compute_neighbour_layout(
            components, self._space, order_by, self._seed
        )
        role = col("stated_role").alias("job_title_group")
        postings = self._points.select("job_id", role, "skill_domain", _point_key())
        joined = join_group_stats(
            postings,
            coordinates,
            ["identity"],
            group_size="weight",
            spread_by=["job_id"],
        )
        return joined.drop("identity", "weight")

    def similar_postings(self, k: int = NEIGHBOURS) -> DataFrame:
        """Return the ``k`` nearest neighbours of each posting as position, neighbour_id and distance.

        The neighbour graph is built on distinct points. All postings at the same point share a candidate list,
        which holds one extra entry because a posting is excluded from its own neighbours.
        """
        postings = self._points.select("job_id", _point_key())
        top_postings = top_per_group(postings, ["identity"], ["job_id"], k + 1)
        members = top_postings.groupBy(col("identity").alias("other")).agg(
            collect_list("job_id").alias("members")
        )
        points = self._different_points
        domain = element_at("labels", -1)
        graph = neighbour_graph(
            points, self._space, k, self._seed, domain, self._sort_keys
        )
        weights = points.select("identity", "weight")
        edges = graph.join(weights, "identity").select(
            "identity", explode(within_reach(k))
        )
        edges = edges.select("identity", "col.distance", "col.identity")
        edges = edges.union(graph.select("identity", lit(0.0), "identity")).toDF(
            "identity", "distance", "other"
        )
        candidates = transform(
            "members", lambda member: struct("distance", member.alias("neighbour_id"))
        )
        nearest = F.slice(
            sort_array(flatten(collect_list(candidates))), 1, k + 1
        ).alias("best")
        edges_with_members = look_up(edges, members, "other").repartition("identity")
        candidate_lists = (
            edges_with_members.groupBy("identity")
            .agg(nearest)
            .join(weights, "identity")
        )
        joined = join_group_stats(
            postings,
            candidate_lists,
            ["identity"],
            group_size="weight",
            spread_by=["job_id"],
        )
        neighbours = F.slice(
            F.filter(
                "best", lambda candidate: candidate["neighbour_id"] != col("job_id")
            ),
            1,
            k,
        )
        return joined.select("job_id", posexplode(neighbours)).selectExpr(
            "job_id", "pos + 1 AS position", "col.neighbour_id", "col.distance"
        )

    def model(self) -> SegmentModel:
        """Return the fitted clusters as a model that can be saved and applied to other postings."""
        clusters = sorted(
            self._clustered.groupBy("cluster_id", "cluster")
            .agg(_cluster_name())
            .take(self._clusters)
        )
        centroids = [
            self._clustering.means[cluster].tolist() for _, cluster, _ in clusters
        ]
        return SegmentModel(
            self._fills,
            self._numbers,
            self._space,
            [name for *_, name in clusters],
            centroids,
        )

    def projection(self) -> DataFrame:
        """Return each posting's scores x and y on the first two principal components."""
        return self._on_plane(self._points).select("job_id", "x", "y")

    def profiles(self) -> DataFrame:
        """Return each cluster's name, size and profile feature means, both raw and min-max scaled across clusters."""
        means = (
            avg(f"traits.{feature}").alias(feature) for feature in PROFILE_FEATURES
        )
        wide_df = self._clustered.groupBy("cluster_id").agg(
            _cluster_name(), count("*").alias("postings"), *means
        )
        long_df = wide_df.unpivot(
            ["cluster_id", "cluster_name", "postings"], None, "trait", "mean"
        )
        min_mean, max_mean = (
            agg_func("mean").over(Window.partitionBy("trait"))
            for agg_func in (F.min, F.max)
        )
        scaled = (col("mean") - min_mean) / (max_mean - min_mean + 1e-9)
        return long_df.select(
            "cluster_id",
            "trait",
            "cluster_name",
            "postings",
            "mean",
            scaled.alias("scaled"),
        )

    def cluster_map(self) -> DataFrame:
        """Return each cluster's name, size, centroid in the PCA projection and RMS distance from that centroid."""
        self.fit()
        return (
            self._on_plane(self._clustered)
            .groupBy("cluster_id")
            .agg(
                _cluster_name(),
                count("*").alias("postings"),
                avg("x").alias("centre_x"),
                avg("y").alias("centre_y"),
                sqrt(var_pop("x") + var_pop("y")).alias("spread"),
            )
        )
