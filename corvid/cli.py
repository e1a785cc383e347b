"""Stand-alone jobs: ``python -m corvid <job> [options]`` or ``spark-submit corvid/cli.py <job> ...``.

Input and output locations are parameters. Encryption keys are read from the
environment variable named by ``--key-env`` so they never appear on a command
line or in logs. Without ``--output`` a job prints all its result rows as JSON lines.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key(args, option: str = "key_env") -> str:
    name = getattr(args, option)
    key = os.environ.get(name)
    if not key:
        raise SystemExit(f"environment variable {name} holds no key")
    return key


PLAN_MODULES = ("activity", "contacts", "engagement", "logs", "profiles", "records", "relational",
                "sequences", "snapshots", "text")

# Jobs with their own options or outputs, handled in ``_run``.
SPECIAL_JOBS = (
    "course-engagement-ranking", "word-count", "log-extract", "log-extract-stream",
    "text-to-tagged-csv", "cell-record-normalize", "latest-snapshot-totals",
    "csv-to-encrypted-orc", "orc-to-decrypted-csv", "contacts-header-csv-load",
    "profile-json-load", "snapshot-csv-load", "profiles-over-age", "keyword-ranking", "phone-encrypt",
    "country-case-trend", "site-busy-hours", "tweet-csv-to-table", "hashtag-daily-counts", "contact-key-rotation",
    "contact-list-cleanup", "snapshot-delivery-load",
)

# Options that are passed on to every job with a parameter of that name.
PARAMETERS = {"country": str, "threshold": int, "min_age": float, "word": str, "prefix": str, "k": int, "gap": float, "year": int,
              "relative_error": float, "min_length": int}


def _parameters(args, job) -> dict:
    """The options given for ``job``; one that the job does not take ends the program."""
    import inspect
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    unknown = given.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        raise SystemExit(f"{args.job} takes no --{sorted(unknown)[0].replace('_', '-')}")
    return given


def folder_jobs() -> dict:
    """Every ``<name>_job(spark, root)`` of the plan modules, as ``<name>`` with hyphens."""
    import importlib
    import inspect

    jobs = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"corvid.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters.values())
                optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "root"] and optional:
                    jobs[name[: -len("_job")].replace("_", "-")] = fn
    return jobs


def _run(args) -> DataFrame | None:
    from corvid.plans import contacts, deliveries, engagement, logs, profiles, records, snapshots, text, tweets
    from corvid.sources.tagged import text_to_tagged_csv
    from corvid.streaming.hashtag_counts import start_hashtag_counts
    from corvid.streaming.log_extract import start_log_extract

    spark = _session(args)
    job, src, out = args.job, args.input, args.output
    if job not in SPECIAL_JOBS:
        run = folder_jobs()[job]
        return run(spark, src, **_parameters(args, run))
    if job == "phone-encrypt":
        return contacts.phone_encrypt_job(spark, src, _key(args))
    if job == "profiles-over-age":
        from corvid.tables import read_table
        table = read_table(spark, src, "profile_json")
        print(f"schema: {profiles.infer_body_schema(table).simpleString()}")
        return profiles.profiles_over_age_job(spark, src, **_parameters(args, profiles.profiles_over_age_job))
    if job == "keyword-ranking":
        return text.keyword_ranking_job(spark, src, stop_words_path=args.stop_words,
                                        **_parameters(args, text.keyword_ranking_job))
    if job == "course-engagement-ranking":
        return engagement.course_engagement_ranking_job(spark, src, views_csv_glob=args.views_csv)
    if job == "word-count" and not out:
        return text.word_count_job(spark, src)
    if job == "word-count":
        metrics = text.word_count_report_job(spark, src, out)
        print("lines: {lines}, blank lines: {blank_lines}, distinct words: {distinct_words}"
              .format(**metrics))
        return None
    if job == "log-extract":
        kept = logs.log_extract_job(spark, src, marker=args.marker, output=out)
        return None if out else kept
    if job == "log-extract-stream":
        query = start_log_extract(spark, src, out, args.checkpoint, marker=args.marker,
                                  available_now=args.once)
        query.awaitTermination()
        return None
    if job == "hashtag-daily-counts":
        start_hashtag_counts(spark, src, out, args.checkpoint, available_now=args.once).awaitTermination()
        return None
    if job == "contact-key-rotation":
        contacts.rotate_contact_key(spark, src, out, _key(args), _key(args, "new_key_env"), stripe_size=args.stripe_size)
        return None
    if job == "tweet-csv-to-table":
        return tweets.tweets_from_csv(spark, src)
    if job == "country-case-trend":
        return snapshots.country_case_trend_job(spark, src, csv_path=args.csv)
    if job == "site-busy-hours":
        return records.site_busy_hours_job(spark, src, rejects=args.rejects)
    if job == "contact-list-cleanup":
        return contacts.contact_list_cleanup_job(spark, src, rejects=args.rejects)
    if job == "snapshot-delivery-load":
        deliveries.load_snapshot_delivery(spark, src, out)
        return None
    if job == "text-to-tagged-csv":
        text_to_tagged_csv(spark, src, out)
        return None
    if job == "cell-record-normalize":
        records.cell_record_normalize_job(spark, src, output=out, zone=args.zone)
        return None
    if job == "latest-snapshot-totals":
        return snapshots.latest_snapshot_totals_job(spark, src, csv_path=args.csv)
    if job == "csv-to-encrypted-orc":
        contacts.csv_to_encrypted_orc(spark, src, out, _key(args), stripe_size=args.stripe_size,
                                      multi_line=not args.single_line)
        return None
    if job == "orc-to-decrypted-csv":
        contacts.orc_to_decrypted_csv(spark, src, out, _key(args))
        return None
    if job == "contacts-header-csv-load":
        df = contacts.contacts_header_csv(spark, src, multi_line=not args.single_line)
        print(f"rows: {df.count()}")
        return df
    if job == "profile-json-load":
        df = profiles.read_json_lines(spark, src)
        print(f"schema: {profiles.schema_report(df)}")
        return df
    from corvid.sources.files import read_csv_inferred
    df = read_csv_inferred(spark, src)
    print(f"schema: {df.schema.simpleString()}")
    return df


JOBS = sorted(set(SPECIAL_JOBS) | set(folder_jobs()))


def _session(args):
    from corvid.session import build_session
    spark = build_session(f"corvid-{args.job}", master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    return spark


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse the command line: a job name and its locations and options."""
    p = argparse.ArgumentParser(prog="corvid", description=__doc__)
    p.add_argument("job", choices=JOBS)
    p.add_argument("--input", required=True,
                   help="folder of Parquet tables, or the files the job reads")
    p.add_argument("--output", help="where the job writes its result")
    p.add_argument("--views-csv", help="glob of headerless view-log CSV files")
    p.add_argument("--csv", help="snapshot CSV files with a header")
    p.add_argument("--rejects", help="where rejected rows are written with the reason")
    p.add_argument("--single-line", action="store_true",
                   help="contacts CSV holds no line breaks within values, so large files can be split among tasks")
    p.add_argument("--stop-words", help="text file of stop words, one per line")
    for name, kind in PARAMETERS.items():
        p.add_argument(f"--{name.replace('_', '-')}", type=kind, help="passed to jobs with this parameter")
    p.add_argument("--marker", default="AUDIT-7Q")
    p.add_argument("--zone", default="Asia/Kolkata")
    p.add_argument("--key-env", default="CORVID_KEY",
                   help="environment variable holding the 16-byte key")
    p.add_argument("--new-key-env", default="CORVID_NEW_KEY", help="environment variable holding the key to change to")
    p.add_argument("--stripe-size", type=int, default=None)
    p.add_argument("--checkpoint", help="streaming checkpoint folder")
    p.add_argument("--once", action="store_true", help="stream what has arrived, then stop")
    p.add_argument("--checkpoint-dir", help="shared folder for checkpoints if the cluster sets none")
    p.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run one job; print its rows, or write them as Parquet when ``--output`` is given."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    result = _run(args)
    if result is not None:
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            for line in result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toLocalIterator():
                print(line[0])
    return 0


if __name__ == "__main__":
    sys.exit(main())
