"""Command-line entry point for the built-in corpus queries: ``python -m rubric_spark.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rubric_spark.llm import queries
from rubric_spark.sources.store import Table

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.benchmark_overlap,
        queries.license_findings,
        queries.toxicity_scores,
        queries.secret_findings,
        queries.token_round_trip,
        queries.personal_data_findings,
        queries.language_predictions,
        queries.near_duplicate_groups,
        queries.embedding_clusters,
        queries.top_collocations,
        queries.language_model_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write its result to a table and print the row count."""
    parser = argparse.ArgumentParser(
        prog="python -m rubric_spark.llm", description="Run a query on a corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--input", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result; earlier results in it are kept",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rubric-spark {args.query}").getOrCreate()
    print(
        Table(spark, args.output)
        .replace(QUERIES[args.query](spark, args.input))
        .count()
    )


if __name__ == "__main__":
    main()
