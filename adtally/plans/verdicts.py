"""Checkpoint a batch's balance check results in the warehouse so an interrupted load need not recompute them.

Results are keyed by everything they depend on: the warehouse version and a digest of the contents of the staged
files and of any tables external to the warehouse.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from adtally.model import STORED_SCHEMAS, Tables
from adtally.operators.settlement import BalanceResult
from adtally.plans.batch import Batch, BaseTables
from adtally.plans.staging import StagedData
from adtally.scratch import SaveFn
from adtally.session import union_all
from adtally.sources.warehouse import Snapshot


def validate_or_resume_batch(
    staged: StagedData, base_tables: BaseTables, save: SaveFn, snapshot: Snapshot
) -> Batch:
    """Build the next batch on ``snapshot``, reusing an interrupted attempt's results if its inputs are unchanged."""
    external_fingerprints = _compute_fingerprints(
        {
            name: base_tables.tables[name]
            for name in STORED_SCHEMAS
            if name not in snapshot
        }
    )
    digest = hashlib.sha256(
        repr((staged.files, base_tables.audit, external_fingerprints)).encode()
    ).hexdigest()[:32]
    path = f"_verdicts/{snapshot.version + 1:08d}-{digest}.json"
    if snapshot.root.exists(path):
        cached = json.loads(snapshot.root.read(path))
        return Batch(
            staged,
            base_tables,
            save,
            BalanceResult(frozenset(cached["accepted"]), dict(cached["changes"])),
        )
    batch = Batch(staged, base_tables, save)
    results = {
        "accepted": sorted(batch.settlement.accepted),
        "changes": list(batch.settlement.changes.items()),
    }
    snapshot.root.publish(path, json.dumps(results).encode())
    return batch


def _compute_fingerprints(tables: Tables) -> list[tuple]:
    """Return the name, row count and sum of row hashes for each non-empty table."""
    if not tables:
        return []
    hashes = union_all(
        df.select(lit(name), xxhash64("*")).toDF("name", "hash")
        for name, df in tables.items()
    )
    totals = hashes.groupBy("name").agg(
        count("*"), F.sum(col("hash").cast("decimal(20)"))
    )
    return sorted(map(tuple, totals.collect()))
