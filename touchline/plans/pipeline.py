"""The batch analysis chain over one data directory.

``MatchPipeline`` opens the stored tables and builds, on demand and once, each stage of
the chain: interruption markers -> prepared feed -> classified rows -> pairs -> hits ->
possession updates and shots.  Stages are lazy DataFrames; nothing runs until a job asks
for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.constants import DEFAULT_CHUNK_ROWS
from touchline.operators import align as align_ops
from touchline.operators import possession as possession_ops
from touchline.operators import prepare as prepare_ops
from touchline.operators import shots as shot_ops
from touchline.functions.geometry import load_goal_boxes
from touchline.sources.tables import Tables, cut_lineage, ship_package


class MatchPipeline:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        chunk_rows: int = DEFAULT_CHUNK_ROWS,
        materialize: bool = True,
        skip_misplaced: bool = False,
    ):
        """``skip_misplaced`` leaves periods with a marker before their start out of the feed
        (they are listed in ``prepared.failed``) instead of failing the job."""
        ship_package(spark)  # shots are walked in Python workers
        self.skip_misplaced = skip_misplaced
        self.spark = spark
        self.data_dir = data_dir
        self.chunk_rows = chunk_rows
        self.materialize = materialize
        self.tables = Tables(spark, data_dir)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Stages read by many later steps are stored once (see ``cut_lineage``)."""
        return cut_lineage(df) if self.materialize else df

    @cached_property
    def markers(self) -> DataFrame:
        """Interruption markers of every match period on the sensor clock.

        Stored once: the feed preparation reads them in several places.
        """
        return self._keep(prepare_ops.interruption_events(self.tables.annotation_lines, self.tables.periods))

    @cached_property
    def marker_places(self) -> DataFrame:
        """Where each marker merges into the feed; reads only the timestamps of the readings."""
        return self._keep(prepare_ops.place_markers(
            self.tables.readings, self.tables.periods, self.markers, chunk_rows=self.chunk_rows))

    @cached_property
    def prepared(self) -> prepare_ops.PreparedFeed:
        feed = prepare_ops.prepare_feed(
            self.tables.readings, self.tables.periods, self.marker_places, chunk_rows=self.chunk_rows,
            strict=not self.skip_misplaced,
        )
        feed.rows = self._keep(feed.rows)
        return feed

    @cached_property
    def classified(self) -> tuple[DataFrame, DataFrame]:
        return align_ops.classify(self.prepared.rows, self.tables.sensors)

    @cached_property
    def pairs(self) -> DataFrame:
        return self.hit_pairs.drop("dist_sq", "hit")

    @cached_property
    def hit_pairs(self) -> DataFrame:
        return self._keep(align_ops.with_hits(align_ops.align(self.classified[0])))

    @cached_property
    def updates(self) -> DataFrame:
        return self._keep(possession_ops.possession_updates(self.hit_pairs))

    @cached_property
    def totals(self) -> DataFrame:
        return possession_ops.possession_totals(self.updates)

    @cached_property
    def directions(self) -> DataFrame:
        return shot_ops.attack_direction(self.tables.players, self.tables.periods)

    @cached_property
    def goal_boxes(self):
        return load_goal_boxes(self.tables.goals)

    @cached_property
    def frames(self) -> DataFrame:
        return self._keep(shot_ops.frames(self.hit_pairs, self.directions, self.goal_boxes))

    @cached_property
    def shots(self) -> DataFrame:
        """Emitted shot rows with ``start`` flags and the ball struct."""
        return self._keep(shot_ops.shot_rows(self.frames, self.chunk_rows))

    def updates_with(self, acc_min_um: int, dist_sq_max: int) -> DataFrame:
        """Possession updates under another hit rule."""
        return possession_ops.possession_updates(
            align_ops.with_hits(self.pairs, acc_min_um=acc_min_um, dist_sq_max=dist_sq_max)
        )

    def periods_with_readings(self) -> DataFrame:
        have = self.tables.readings.select("match_id").distinct()
        return self.tables.periods.join(have, "match_id", "left_semi")


def public(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])
