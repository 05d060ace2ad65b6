"""Fingerprints of input files, so derived tables are rebuilt only when their
inputs or the code that derives them change."""

from __future__ import annotations

import hashlib
import pathlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of change of the files of a table, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("s"),
    ).first()
    return f"{row['n']}-{row['s']}"


def _code_digest() -> str:
    root = pathlib.Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


CODE_DIGEST = _code_digest()


def derivation_tag(*fingerprints: str) -> str:
    """Tag of a derived table: the library code and every input's fingerprint."""
    joined = "|".join([CODE_DIGEST, *fingerprints])
    return hashlib.sha1(joined.encode()).hexdigest()[:20]
