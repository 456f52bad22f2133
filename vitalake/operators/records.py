"""The record set: landing inputs and the frames every analysis derives from them.

``RecordSet`` holds the three record inputs (composition feed, status feed,
template uploads) and builds each derived frame once, lazily: outcomes,
current compositions, their bodies, nodes, elements and blood-pressure events.
Reusing the same frame objects within a job lets Spark reuse exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import nodes as N
from vitalake.runtime import shared_dir
from vitalake.sources import compositions as C
from vitalake.sources.ehr_status import ingest_ehr_status
from vitalake.sources.landing import read_table


class RecordSet:
    def __init__(self, feed: DataFrame, status_feed: DataFrame, template_docs: DataFrame):
        self.feed = feed
        self.status_feed = status_feed
        self.template_docs = template_docs

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "RecordSet":
        return cls(
            read_table(spark, root, "composition_feed"),
            read_table(spark, root, "ehr_status_feed"),
            read_table(spark, root, "template_docs"),
        )

    @classmethod
    def from_store(cls, store: DataFrame, status_feed: DataFrame, template_docs: DataFrame) -> "RecordSet":
        """The record set over compositions that are already judged and stored."""
        records = cls(store, status_feed, template_docs)
        records.__dict__["judged"] = store.drop("body", "object_id", "version").withColumn("outcome", F.lit("accepted"))
        return records

    @property
    def spark(self) -> SparkSession:
        return self.feed.sparkSession

    @cached_property
    def ehrs(self) -> DataFrame:
        return ingest_ehr_status(self.status_feed)

    @cached_property
    def judged(self) -> DataFrame:
        return C.ingest_outcomes(self.feed, self.status_feed, self.template_docs)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.judged.select(*C.OUTCOME_COLUMNS)

    @cached_property
    def current(self) -> DataFrame:
        """Current compositions with typed header columns, without the body."""
        return C.latest_versions(self.judged)

    @cached_property
    def documents(self) -> DataFrame:
        """Current compositions with header columns and the original body text."""
        return C.attach_bodies(self.current, self.feed)

    @cached_property
    def nodes(self) -> DataFrame:
        return N.walk_nodes(self.documents)

    @cached_property
    def elements(self) -> DataFrame:
        """Leaf elements with every node column (event path and time included)."""
        return self.nodes.where("has_value")

    @cached_property
    def bp_events(self) -> DataFrame:
        return N.blood_pressure_events(self.documents)

    def bp_events_with(self, *header: str) -> DataFrame:
        """Blood-pressure events with header columns of their composition."""
        return N.blood_pressure_events(self.documents, *header)

    def elements_at(self, path: str) -> DataFrame:
        """Leaf elements at one path; the walk enters no other branch."""
        return N.walk_nodes(self.documents, F.array(F.lit(path))).where("has_value")

    def elements_of(self, paths: DataFrame) -> DataFrame:
        """Leaf elements at ``paths`` (template_id, path); the walk enters no other branch.

        The paths make one row per template, few beside the records, so they are sent to every task.
        """
        wanted = paths.groupBy("template_id").agg(F.collect_set("path").alias("wanted"))
        return N.walk_nodes(self.documents.join(F.broadcast(wanted), "template_id"), F.col("wanted")).where("has_value")

    def materialize(self, *names: str) -> "RecordSet":
        """Checkpoint the named derived frames to the shared folder, in the order given.

        A job that reads one walk several times (every template check, every
        CDM table) then walks each record body once, and a lost executor
        recomputes from the stored frame instead of from the feed.
        """
        shared_dir(self.spark)
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint()
        return self

    def narrow_to_blood_pressure(self) -> "RecordSet":
        """Keep only the nodes of blood-pressure events, stored once, and take the events from them.

        FHIR export reads the walk twice (mapped readings and the event pivot); both only need the event nodes and the
        nodes below them, so the bodies are walked a single time.
        """
        under = (F.col("path") == N.BP_EVENT_PATH) | F.col("path").startswith(N.BP_EVENT_PATH + "/")
        self.__dict__["nodes"] = self.nodes.where(under)
        self.materialize("nodes")
        self.__dict__["bp_events"] = N.pivot_observations(self.nodes)
        return self

    def with_header(self, df: DataFrame, *cols: str) -> DataFrame:
        """Attach header columns of the current composition to rows keyed by uid."""
        h = self.current.select("uid", *cols)
        return df.join(h, "uid")


def ehr_contains(records: RecordSet) -> DataFrame:
    """EHR e CONTAINS COMPOSITION c: each current composition paired with its EHR."""
    e = records.ehrs.select("ehr_id", "subject_id")
    c = records.current.select("ehr_id", "uid", "template_id", "start_time")
    return c.join(e, "ehr_id").select("ehr_id", "uid", "subject_id", "template_id", "start_time")
