"""Command line: rebuild the lake from raw staging files.

    spark-submit --master yarn --py-files spendlake.zip spendlake/__main__.py \\
        --claims 's3a://bucket/staging/Ano-*.json' \\
        --register 's3a://bucket/staging/K3241.K03200Y*.EMPRECSV' \\
        --legal-forms 's3a://bucket/staging/F.K03200$Z.D21217.NATJUCSV' \\
        --typed s3a://bucket/sor --star s3a://bucket/sot

Prints the run's eight check rows. Set ``spark.checkpoint.dir`` to a folder
the cluster shares.
"""

from __future__ import annotations

import argparse


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, rebuild the lake and print the run's check rows."""
    from pyspark.sql import SparkSession

    from spendlake.plans.lake import refresh_from_files

    parser = argparse.ArgumentParser(prog="spendlake", description="Rebuild the expense lake from raw files.")
    parser.add_argument("--claims", required=True, help="JSON claim documents (path or glob)")
    parser.add_argument("--register", required=True, help="company register CSV shards (path or glob)")
    parser.add_argument("--legal-forms", required=True, help="legal-form lookup CSV in Windows-1252")
    parser.add_argument("--typed", required=True, help="root of the typed layer")
    parser.add_argument("--star", required=True, help="root of the star schema and check log")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("spendlake-refresh").getOrCreate()
    log = refresh_from_files(spark, args.claims, args.register, args.legal_forms, args.typed, args.star)
    log.show(truncate=False)


if __name__ == "__main__":
    main()
