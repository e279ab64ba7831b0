"""Which handles, across all archives, are the same contact.

Handles are linked when an identifier (contact_identifier or
uncanonicalized_id) of one equals an identifier of the other; components are
the transitive closure.  Each identifier value links its handles to the least
of them, so a value shared by very many handles gives as many edges as it has
handles, and the components of those edges are the contacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.model import CONTACT
from chatlake.plans.components import connected_components


def handle_identity_components(handles: DataFrame) -> DataFrame:
    """One row per handle with its component's least handle and size.

    A handle is named by the struct (archive_id, handle_id), which orders by
    archive and then by number.
    """
    node = F.struct(*CONTACT)
    ids = handles.select(
        node.alias("a"), F.explode(F.array("contact_identifier", "uncanonicalized_id")).alias("value")
    ).where("value IS NOT NULL")
    first = ids.groupBy("value").agg(F.min("a").alias("b"))
    components = connected_components(ids.join(first, "value").select("a", "b"))
    nodes = handles.select(node.alias("node")).distinct()
    labelled = nodes.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(
        "node.*",
        F.col("component.archive_id").alias("component_archive_id"),
        F.col("component.handle_id").alias("component_handle_id"),
        "component_size",
    )
