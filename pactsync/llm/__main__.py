"""Run a corpus job and write its output: ``python -m pactsync.llm <job> <data_dir> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pactsync.llm.decontamination import benchmark_contamination
from pactsync.llm.language import document_languages
from pactsync.llm.line_dedup import deduplicated_lines
from pactsync.llm.near_dedup import near_duplicates
from pactsync.llm.packing import packed_sequences
from pactsync.llm.quality import quality_verdicts
from pactsync.llm.scoring import language_model_scores
from pactsync.llm.suffix_dedup import deduplicated_strings
from pactsync.llm.token_counts import document_token_counts
from pactsync.llm.unit_dedup import deduplicated_passages
from pactsync.workspace import temporary_stages

JOBS = (
    quality_verdicts,
    document_languages,
    language_model_scores,
    deduplicated_lines,
    near_duplicates,
    deduplicated_passages,
    deduplicated_strings,
    benchmark_contamination,
    document_token_counts,
    packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in the active Spark session or a new one, then clean up its staging data."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="pactsync.llm")
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    with temporary_stages():
        jobs[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
