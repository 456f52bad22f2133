"""Which patients and readings a measuring device served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.nodes import BP_ARCHETYPE

DEVICE = "openEHR-EHR-CLUSTER.device.v1"
SERIAL = "at0002"  # the element of a device that holds its serial number
ENTRY = r"^/content\[\d+\]"


def device_parts(nodes: DataFrame) -> DataFrame:
    """The nodes that ``trace_devices`` needs: devices in blood-pressure entries and their serial numbers."""
    inside = F.col("path").startswith(f"/content[{BP_ARCHETYPE}]") & F.col("path").contains(f"[{DEVICE}]")
    return nodes.where(inside & F.col("node_id").isin(DEVICE, SERIAL)).select("uid", "instance_path", "path", "parent_instance_path", "node_id", "has_value", "text")


def trace_devices(parts: DataFrame, events: DataFrame) -> DataFrame:
    """One row per serial number and patient with the readings that the device served.

    A device serves every event of its own content entry, each counted once however often the serial number stands
    there. Devices without a serial number are left out. ``as_part`` tells whether it was fitted inside another device.
    """
    order = F.transform(F.regexp_extract_all("instance_path", F.lit(r"\[(\d+)\]"), 1), lambda x: x.cast("int"))
    serials = parts.where((F.col("node_id") == SERIAL) & F.col("has_value")).groupBy("uid", F.col("parent_instance_path").alias("instance_path")).agg(
        F.regexp_replace(F.min_by("text", order), r"(?U)^\s+|\s+$", "").alias("serial")
    )
    fitted = F.size(F.split("path", DEVICE.replace(".", r"\."))) > 2
    devices = parts.where(F.col("node_id") == DEVICE).select("uid", "instance_path", F.regexp_extract("instance_path", ENTRY, 0).alias("entry"), fitted.alias("fitted"))
    per_entry = devices.join(serials, ["uid", "instance_path"]).where("serial <> ''").groupBy("uid", "entry", "serial").agg(F.max("fitted").alias("fitted"))
    served = events.select("uid", F.regexp_extract("event_path", ENTRY, 0).alias("entry"), "ehr_id", "event_time")
    return per_entry.join(served, ["uid", "entry"]).groupBy("serial", "ehr_id").agg(
        F.count("*").alias("readings"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.max("fitted").alias("as_part")
    )
