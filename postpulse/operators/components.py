"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import shared_dir


def connected_members(membership: DataFrame) -> DataFrame:
    """(member, component) for a table (member, bond): members that share a bond are
    connected, and the component is its smallest member.

    Every round passes the smallest known member along the bonds and then follows
    it one step further, so the number of rounds stays far below a chain's length.
    Each round is cut off by a checkpoint in the shared folder.
    """
    shared_dir(membership.sparkSession)
    # Bonds with the same smallest member connect the same things, so they become one:
    # near copies share hundreds of bonds, and the rounds need a single one of them.
    smallest = membership.groupBy("bond").agg(F.min("member").alias("smallest"))
    membership = (
        membership.join(smallest, "bond")
        .select("member", F.col("smallest").alias("bond"))
        .distinct()
        .checkpoint()
    )
    known = membership.groupBy("member").agg(F.min("member").alias("component")).checkpoint()
    while True:
        per_bond = (
            membership.join(known, "member").groupBy("bond").agg(F.min("component").alias("nearest"))
        )
        reached = membership.join(per_bond, "bond").groupBy("member").agg(F.min("nearest").alias("near"))
        ahead = known.select(F.col("member").alias("near"), F.col("component").alias("further"))
        new = (
            known.join(reached, "member")
            .join(ahead, "near")
            .select("member", "component", F.least("further", "near").alias("found"))
            .checkpoint()
        )
        if new.where("found < component").isEmpty():
            return known
        known = new.select("member", F.col("found").alias("component"))
