"""Command-line interface with one subcommand per job. Uses standard Spark configuration."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from logmill.functions.labels import KINDS
from logmill.models.serving import BUILT_IN, resolve_predictor
from logmill.operators.labelling import BOTH, MODES
from logmill.plans import (
    bundle,
    corpus,
    correction,
    file_reports,
    intake,
    migration,
    preprocess,
    refresh,
    rule_drafts,
    takeover,
    upkeep,
)
from logmill.plans.master import MASTER, Master
from logmill.runtime.session import build_session
from logmill.sources.catalog_files import read_catalog, read_catalog_document
from logmill.sources.config import read_config_files
from logmill.sources.log_tree import PLAIN_AND_GZIP_LOGS, read_log_tree
from logmill.sources.stage_files import write_csv
from logmill.sources.store import Store
from logmill.sources.tables import (
    CORPUS_LINES,
    INBOX_FILES,
    SUBWORD_VOCAB,
    UPLOAD_LINES,
    UPLOADS,
    read_spread,
)
from logmill.streaming.inbox import watch_folder
from logmill.streaming.running import stream_table
from logmill.streaming.service import run_service

Command = Callable[[SparkSession, argparse.Namespace], None]

ARGUMENTS = {
    "input": {"help": "the file or folder to read"},
    "output": {"help": "a new folder for the result"},
    "work_dir": {"help": "the folder that holds the stages of the offline flow"},
    "store": {
        "help": "the folder that holds rules, memories, catalog, master and ledger"
    },
    "kind": {"choices": KINDS, "help": "which memory the JSON files are for"},
    "vocabulary": {"help": "a Parquet table of token_id and piece"},
    "query": {
        "help": "a function of logmill.queries, such as label_reports.team_workload"
    },
    "--pretrained": {
        "metavar": "FOLDER",
        "help": "go on from the tagger of an earlier run",
    },
    "--year": {
        "type": int,
        "help": "the year of times that name none (default: this year)",
    },
    "--training": {
        "action": "store_true",
        "help": "also read .log.gz; one dataset per folder",
    },
    "--gzip": {"action": "store_true", "help": "compress the CSV and JSON Lines files"},
    "new_predictor": {
        "help": "the template model to change to, named as for --predictor"
    },
    "--predictor": {
        "help": f"a model folder, MODULE:FACTORY, or one of {', '.join(BUILT_IN)}"
    },
    "--mode": {"choices": MODES, "default": BOTH},
    "--every": {"metavar": "INTERVAL", "help": "keep running, such as '10 seconds'"},
    "--jobs-per-run": {
        "type": int,
        "help": "jobs published together (default: ever larger runs)",
    },
    "--archive": {"metavar": "FOLDER", "help": "move handled files here"},
    "--job": {"metavar": "BATCH_ID", "help": "only this job"},
    "--as-of": {"type": int, "metavar": "BATCH_SEQ", "help": "only up to this batch"},
}


def _run_preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse a directory tree of log files into CSV tables."""
    job = (
        preprocess.preprocess_training_corpus
        if args.training
        else preprocess.preprocess_log_tree
    )
    job(spark, args.input, args.output, args.year, args.gzip)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a store's parsed table from a directory tree of log files."""
    report = refresh.refresh_log_tree(args.input, Store(spark, args.store), args.year)
    report.groupBy("status").count().show()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write summary, top-template and anomaly reports for parsed logs."""
    file_reports.report_parsed_logs(spark, args.input, args.output).summary.show(
        truncate=False
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse, template and cluster a corpus of logs."""
    corpus.train(
        spark,
        args.input,
        args.work_dir,
        args.predictor,
        year=args.year,
        compress=args.gzip,
    )


def _run_export_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export training and validation pairs for a template model."""
    pairs = corpus.export_training_data(spark, args.work_dir, args.gzip)
    pairs.groupBy("split").count().show()


def _run_finetune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the token-edit template model on the exported pairs."""
    vocabulary = spark.read.schema(SUBWORD_VOCAB.schema).parquet(args.vocabulary)
    corpus.finetune_template_model(
        spark, args.work_dir, vocabulary, args.pretrained
    ).show()


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show per-stage template compression for a corpus."""
    corpus.evaluate_compression(spark, args.work_dir).show()


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag log lines in a directory tree that match no cluster of a trained corpus."""
    lines = read_log_tree(spark, args.input, PLAIN_AND_GZIP_LOGS).withColumnRenamed(
        "line", "raw"
    )
    write_csv(corpus.score(lines, CORPUS_LINES.key, args.work_dir), args.output)


def _run_load_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and activate rules from a JSON file."""
    upkeep.load_rules(args.input, Store(spark, args.store))


def _run_load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load clusters into a new store from a catalog folder or a single .json document."""
    reader = read_catalog_document if args.input.endswith(".json") else read_catalog
    upkeep.load_catalog(reader(spark, args.input), Store(spark, args.store))


def _run_import_memory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import JSON label mappings into a label memory."""
    config_files = read_config_files(spark, args.input, args.kind)
    upkeep.import_label_memory(config_files, Store(spark, args.store))


def _run_bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the initial template memory from a CSV of hand-labelled lines."""
    predictor = resolve_predictor(spark, args.predictor)
    upkeep.bootstrap_template_memory(args.input, Store(spark, args.store), predictor)


def _run_label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label the text and CSV files in a folder and append them to the master table."""
    predictor = resolve_predictor(spark, args.predictor)
    jobs = intake.submit_files(
        args.input, Store(spark, args.store), args.mode, predictor=predictor
    )
    jobs.select("batch_id", "source_file", "status", "total_rows", "error").show(
        truncate=False
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder and label each new file once."""
    store = Store(spark, args.store)
    options = _build_queue_options(spark, args)
    watch_folder(
        args.input, store, args.archive, args.every, **options
    ).awaitTermination()


def _run_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream uploads and inbox files from a table directory into a single labelling queue."""
    streams = (
        stream_table(spark, table.path(args.input), table)
        for table in (UPLOADS, INBOX_FILES)
    )
    read_lines = partial(read_spread, spark, args.input, UPLOAD_LINES)
    store = Store(spark, args.store)
    options = _build_queue_options(spark, args)
    run_service(*streams, read_lines, store, args.every, **options).awaitTermination()


def _build_queue_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    predictor = resolve_predictor(spark, args.predictor)
    return {"predictor": predictor, "jobs_per_run": args.jobs_per_run}


def _run_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest jobs in the ledger."""
    jobs = Master(Store(spark, args.store)).ledger()
    selected_jobs = jobs.filter(jobs.batch_id == args.job) if args.job else jobs
    selected_jobs.orderBy(jobs.batch_seq.desc()).show(truncate=False)


def _run_result(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export labelled rows from the master table as CSV."""
    master = Master(Store(spark, args.store))
    if args.job and args.as_of is not None:
        raise SystemExit("give either --job or --as-of")
    result_df = (
        master.result(args.job) if args.as_of is None else master.as_of(args.as_of)
    )
    write_csv(result_df, args.output)


def _run_retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry failed labelling jobs for the files in a folder."""
    predictor = resolve_predictor(spark, args.predictor)
    intake.retry_failed_files(args.input, Store(spark, args.store), predictor=predictor)


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate the template memory to another predictor using the lines in the master table."""
    store = Store(spark, args.store)
    old, new = (
        resolve_predictor(spark, name) for name in (args.predictor, args.new_predictor)
    )
    lines = Master(store).result().select(*MASTER.key, "raw")
    report = migration.migrate_template_memory(lines, MASTER.key, store, old, new)
    report.groupBy("status").count().show()


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct the template memory from a hand-labelled CSV and backfill the master table."""
    store = Store(spark, args.store)
    predictor = resolve_predictor(spark, args.predictor)
    corrections = upkeep.build_memory_from_examples(spark, args.input, predictor)
    changed_df = correction.correct_label_history(
        corrections, store, predictor=predictor
    )
    changed_df.groupBy("old_label", "final_label", "direct").count().show()


def _run_draft_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Draft a rule file from the template memory and evaluate it against the master table."""
    store = Store(spark, args.store)
    predictor = resolve_predictor(spark, args.predictor)
    drafts = rule_drafts.draft_rules(
        Master(store).result(), store, args.output, predictor
    )
    drafts.orderBy(drafts.gained_lines.desc()).show(truncate=False)


def _run_export_bundle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the rules, catalog and label memories as JSON files for another installation."""
    bundle.export_bundle(Store(spark, args.store), args.output)


def _run_load_bundle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set up a new store from an exported bundle."""
    bundle.load_bundle(args.input, Store(spark, args.store))


def _run_export_master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the full master table as sorted CSV that can be restored into another store."""
    takeover.export_master(Master(Store(spark, args.store)).result(), args.output)


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the master table, catalog and label memories from a master CSV."""
    store = Store(spark, args.store)
    predictor = resolve_predictor(spark, args.predictor)
    takeover.restore_from_master(args.input, store, predictor).groupBy(
        "kind"
    ).count().show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a table directory and write the result as Parquet."""
    query = pkgutil.resolve_name(f"logmill.queries.{args.query}")
    query(spark, args.input).write.parquet(args.output)


COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "preprocess": (
        _run_preprocess,
        ["input", "output", "--training", "--year", "--gzip"],
    ),
    "refresh": (_run_refresh, ["input", "store", "--year"]),
    "report": (_run_report, ["input", "output"]),
    "train": (_run_train, ["input", "work_dir", "--predictor", "--year", "--gzip"]),
    "export-pairs": (_run_export_pairs, ["work_dir", "--gzip"]),
    "finetune": (_run_finetune, ["work_dir", "vocabulary", "--pretrained"]),
    "evaluate": (_run_evaluate, ["work_dir"]),
    "score": (_run_score, ["input", "work_dir", "output"]),
    "load-rules": (_run_load_rules, ["input", "store"]),
    "load-catalog": (_run_load_catalog, ["input", "store"]),
    "import-memory": (_run_import_memory, ["kind", "input", "store"]),
    "bootstrap": (_run_bootstrap, ["input", "store", "--predictor"]),
    "label": (_run_label, ["input", "store", "--mode", "--predictor"]),
    "watch": (
        _run_watch,
        ["input", "store", "--every", "--archive", "--predictor", "--jobs-per-run"],
    ),
    "serve": (
        _run_serve,
        ["input", "store", "--every", "--predictor", "--jobs-per-run"],
    ),
    "retry": (_run_retry, ["input", "store", "--predictor"]),
    "migrate": (_run_migrate, ["store", "new_predictor", "--predictor"]),
    "correct": (_run_correct, ["input", "store", "--predictor"]),
    "draft-rules": (_run_draft_rules, ["store", "output", "--predictor"]),
    "export-bundle": (_run_export_bundle, ["store", "output"]),
    "load-bundle": (_run_load_bundle, ["input", "store"]),
    "export-master": (_run_export_master, ["store", "output"]),
    "restore": (_run_restore, ["input", "store", "--predictor"]),
    "status": (_run_status, ["store", "--job"]),
    "result": (_run_result, ["store", "output", "--job", "--as-of"]),
    "query": (_run_query, ["query", "input", "output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        "logmill", description="Parse, cluster and label logs."
    )
    subcommands = parser.add_subparsers(dest="name", required=True)
    for name, (command, arguments) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("logmill").setLevel(logging.INFO)
    args.command(build_session(f"logmill {args.name}"), args)
