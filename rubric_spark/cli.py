"""Command-line interface for the batch and streaming jobs: ``python -m rubric_spark <job> --help``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rubric_spark import config
from rubric_spark.functions.encoding import config_for_vocabulary
from rubric_spark.modeling.exported import ExportConfig, ExportedModel
from rubric_spark.modeling.ordinal import OrdinalScorer
from rubric_spark.modeling.scorer import Scorer, ScorerConfig
from rubric_spark.modeling.stepwise import StepwiseScorer, TrainingConfig
from rubric_spark.operators.chunking import ChunkColumns
from rubric_spark.operators.conformal import DEFAULT_LEVEL
from rubric_spark.operators.review import find_comparable_examples
from rubric_spark.operators.slice_causes import find_root_causes
from rubric_spark.operators.weak_slices import SliceSearch
from rubric_spark.plans import (
    audit,
    checkpoints,
    deliveries,
    evaluate,
    ingest,
    prepare,
    score,
    score_sets,
    train,
)
from rubric_spark.queries import (
    intake,
    metrics,
    preparation,
    reporting,
    splitting,
    streams,
    tokens,
    training,
)
from rubric_spark.sources import uploads
from rubric_spark.sources.readers import (
    FORMAT_OPTIONS,
    read_with_schema,
    read_responses,
)
from rubric_spark.sources.schemas import RESPONSES, TABLES
from rubric_spark.sources.store import Table, read_report
from rubric_spark.streaming import matching, monitors, scores
from rubric_spark.streaming.feeds import read_feed
from rubric_spark.streaming.intake import dedupe_feed, ingest_feed, prepare_feed

Options = argparse.Namespace
Parser = argparse.ArgumentParser

QUERIES = {
    name: query
    for module in (
        intake,
        metrics,
        preparation,
        reporting,
        splitting,
        streams,
        tokens,
        training,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
# Maps each streaming job to its entry point and the table that defines its input schema.
STREAMS = {
    "ingest": (ingest_feed, "upload_records"),
    "dedupe": (dedupe_feed, "new_responses"),
    "prepare": (prepare_feed, "new_responses"),
    "score": (scores.score_feed, "new_responses"),
    "pool": (scores.pool_feed, "chunk_scores"),
    "match": (matching.match_feeds, "responses"),
    "quality": (monitors.monitor_quality, "responses"),
    "agreement": (monitors.monitor_agreement, "predictions"),
}
_SPECIAL_TOKEN_HELP = {
    "bos_id": "opens a sequence",
    "eos_id": "closes a sequence",
    "pad_id": "fills a sequence",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON. Exit with a usage error on invalid settings, paths or columns."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rubric-spark {options.job}").getOrCreate()
    try:
        print(json.dumps(options.run(spark, options), indent=2))
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog} {options.job}: error: {error}\n")


def _prepare(spark: SparkSession, options: Options) -> object:
    """Add quality flags to raw responses, tokenize them and assign leakage-safe splits."""
    prepare_config = _prepare_config(spark, options)
    return prepare.run_preparation(
        _read_input_responses(spark, options), options.output, prepare_config
    ).report


def _prepare_uploads(spark: SparkSession, options: Options) -> object:
    """Run the prepare job on a table of uploaded JSON and CSV records."""
    prepare_config = _prepare_config(spark, options)
    return prepare.run_upload_preparation(
        _read_input(spark, options, "upload_records"), options.output, prepare_config
    ).report


def _chunk_documents(spark: SparkSession, options: Options) -> object:
    """Tokenize long texts without truncation and write one row per token chunk."""
    tokenizer_config = _tokenizer_config(spark, options)
    prepare_config = config.PrepareConfig(
        tokenizer=tokenizer_config, chunks=_chunk_config(options, tokenizer_config)
    )
    documents_df = read_with_schema(
        spark, options.input, RESPONSES, options.format, options.schema
    )
    return {
        "chunks": prepare.run_document_chunking(
            documents_df, options.output, dict(options.column), prepare_config
        ).count()
    }


def _reencode(spark: SparkSession, options: Options) -> object:
    """Add chunks encoded with another vocabulary to a prepared table, preserving its columns and splits."""
    prepared_df = Table(spark, options.input).read()
    tokenizer_config = _tokenizer_config(spark, options)
    chunk_config = _chunk_config(options, tokenizer_config)
    chunk_cols = ChunkColumns(*options.names)
    reencoded_df = prepare.run_reencoding(
        prepared_df,
        options.output,
        tokenizer_config,
        chunk_config,
        chunk_cols,
        options.text_col,
    )
    return {"rows": reencoded_df.count()}


def _verify(spark: SparkSession, options: Options) -> object:
    """Reconcile the output of a prepare run with the rows it read, and write the row counts per destination."""
    ledger_df = Table(spark, f"{options.output}/ledger").replace(
        audit.verify_run(spark, options.input)
    )
    return dict(ledger_df.select("destination", "n_rows").collect())


def _compare(spark: SparkSession, options: Options) -> object:
    """List the responses that were added, removed, changed or moved between two prepare runs."""
    return audit.compare_runs(
        spark, options.old, options.input, options.output, options.columns
    ).report


def _ingest(spark: SparkSession, options: Options) -> object:
    """Incrementally load uploaded records and quarantine the malformed ones."""
    ingested_df = ingest.ingest(
        uploads.parse_uploads(_read_input(spark, options, "upload_records")),
        options.output,
    )
    return dict(ingested_df.groupBy("status").count().collect())


def _merge(spark: SparkSession, options: Options) -> object:
    """Merge a delivery into the response table, keeping the first row seen for each id."""
    return {
        "rows": deliveries.merge_delivery(
            _read_input_responses(spark, options), options.name, options.output
        ).count()
    }


def _screen(spark: SparkSession, options: Options) -> object:
    """Dry-run a merge, reporting the outcome for each row of a delivery and any row that already has its id."""
    screened_df = deliveries.screen_delivery(
        _read_input_responses(spark, options), options.output
    )
    return dict(
        Table(spark, f"{options.output}/screened")
        .replace(screened_df)
        .groupBy("outcome")
        .count()
        .collect()
    )


def _publish(spark: SparkSession, options: Options) -> object:
    """Upsert a batch of predictions into the table of current scores."""
    predictions_df = _read_input(spark, options, "predictions")
    return {
        "rows": deliveries.publish_scores(
            predictions_df, options.name, options.output, options.compact
        ).count()
    }


def _evaluate(spark: SparkSession, options: Options) -> object:
    """Measure each model's agreement with human scores on the test split, by prompt and by length."""
    split_config = _split_config(options)
    predictions_df = _read_predictions(spark, options)
    return evaluate.run_evaluation(
        _read_input_responses(spark, options),
        predictions_df,
        options.output,
        split_config,
    ).report


def _weak_slices(spark: SparkSession, options: Options) -> object:
    """Search all combinations of the given attributes for slices with significantly higher model error."""
    search_config = SliceSearch(
        tuple(options.attributes), options.min_size, options.false_discovery_rate
    )
    students_df = read_with_schema(spark, options.students, TABLES["students"])
    predictions_df = _read_predictions(spark, options)
    result = evaluate.run_slice_search(
        _read_input_responses(spark, options),
        predictions_df,
        students_df,
        options.output,
        search_config,
    )
    if not options.causes:
        return result.report
    causes_df = Table(spark, f"{options.output}/causes").replace(
        find_root_causes(result.slices, search_config.attributes)
    )
    return result.report | {"causes": causes_df.filter("is_cause").count()}


def _examples(spark: SparkSession, options: Options) -> object:
    """For each mis-scored test response, find the most similar human-scored training responses to the same prompt."""
    responses_df = _load_split_responses(spark, options)
    predictions_df = _read_predictions(spark, options)
    examples_df = find_comparable_examples(
        responses_df, predictions_df, options.count, num_labels=options.num_labels
    )
    return {
        "rows": Table(spark, f"{options.output}/examples").replace(examples_df).count()
    }


def _train(spark: SparkSession, options: Options) -> object:
    """Fit a linear scorer on the train split, save it, and report its agreement on the validation split."""
    scorer_config = ScorerConfig(
        options.num_labels,
        options.hash_bits,
        options.l2,
        options.tolerance,
        options.max_iter,
    )
    responses_df, scorer_config = _load_training_input(spark, options, scorer_config)
    train.train_scorer(
        responses_df,
        options.output,
        scorer_config,
        OrdinalScorer if options.ordinal else Scorer,
        options.prepared,
    )
    return read_report(spark, options.output)


def _train_epochs(spark: SparkSession, options: Options) -> object:
    """Train the linear scorer epoch by epoch, resuming an interrupted run, and keep the best checkpoint."""
    training_config = TrainingConfig(
        **{field.name: vars(options)[field.name] for field in fields(TrainingConfig)}
    )
    responses_df, scorer_config = _load_training_input(
        spark, options, ScorerConfig(options.num_labels, options.hash_bits)
    )
    initial_model = (
        StepwiseScorer.load(spark, options.start)
        if options.start
        else StepwiseScorer.untrained(scorer_config)
    )
    if options.prepared and initial_model.config.prompt != scorer_config.prompt:
        raise ValueError(
            f"{options.start} was trained with another prompt layout than this dataset has"
        )
    checkpoints.train_in_epochs(
        responses_df, options.output, initial_model, training_config, options.prepared
    )
    return read_report(spark, options.output)


def _score_sets(spark: SparkSession, options: Options) -> object:
    """Build conformal prediction sets at a target coverage level from the predictions saved by train."""
    score_sets.run_score_sets(
        Table(spark, options.input).read(),
        options.output,
        options.level,
        options.by_score,
    )
    return read_report(spark, options.output)


def _adopt(spark: SparkSession, options: Options) -> object:
    """Import an externally fine-tuned transformer from a directory containing model.onnx and tokenizer.json."""
    tokenizer_config = config.TokenizerConfig(max_length=options.max_length)
    export_config = ExportConfig(
        options.num_labels,
        _prompt_config(options),
        tokenizer_config,
        options.whole_text,
    )
    if options.name:
        registry_df = spark.read.parquet(options.input)
        model = ExportedModel.adopt_from_registry(
            registry_df, options.name, options.output, export_config
        )
    else:
        model = ExportedModel.adopt(spark, options.input, options.output, export_config)
    return {"model_id": model.model_id, "name": model.name}


def _score(spark: SparkSession, options: Options) -> object:
    """Score a delivery with a model saved by train, train-epochs or adopt."""
    calibration = (
        score_sets.load_calibration(spark, options.calibration)
        if options.calibration
        else None
    )
    scored_df = score.score_delivery(
        options.model,
        _read_input_responses(spark, options),
        options.output,
        calibration=calibration,
    )
    return {"rows": scored_df.count()}


def _stream(spark: SparkSession, options: Options) -> object:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    start_query, table_name = STREAMS[options.name]
    inputs = [read_feed(spark, options.input, TABLES[table_name])]
    if options.name == "score":
        inputs.insert(0, _require_option(options.model, "--model"))
    if options.name == "match":
        inputs.append(
            read_feed(
                spark,
                _require_option(options.predictions, "--predictions"),
                TABLES["predictions"],
            )
        )
    query = start_query(*inputs, options.output, every=options.every)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress.batchId}


def _query(spark: SparkSession, options: Options) -> object:
    """Run a predefined query on a directory of Parquet tables and write its result."""
    return {
        "rows": Table(spark, options.output)
        .replace(QUERIES[options.name](spark, options.input))
        .count()
    }


def _require_option(value: str | None, option: str) -> str:
    if value is None:
        raise ValueError(f"This job needs {option}")
    return value


def _read_input(spark: SparkSession, options: Options, table_name: str) -> DataFrame:
    return read_with_schema(
        spark, options.input, TABLES[table_name], options.format, options.schema
    )


def _read_input_responses(spark: SparkSession, options: Options) -> DataFrame:
    return read_responses(
        spark, options.input, options.format, dict(options.column), options.schema
    )


def _read_predictions(spark: SparkSession, options: Options) -> DataFrame:
    return read_with_schema(spark, options.predictions, TABLES["predictions"])


def _load_split_responses(spark: SparkSession, options: Options) -> DataFrame:
    split_config = _split_config(options)
    return prepare.deduplicate_and_split(
        _read_input_responses(spark, options), split_config
    )


def _load_training_input(
    spark: SparkSession, options: Options, scorer_config: ScorerConfig
) -> tuple[DataFrame, ScorerConfig]:
    """Return the responses with their split assignments, and the scorer config with the matching prompt layout."""
    if options.prepared:
        return train.prepared_examples(spark, options.input, scorer_config)
    return _load_split_responses(spark, options), replace(
        scorer_config, prompt=_prompt_config(options)
    )


def _split_config(options: Options) -> config.SplitConfig:
    kwargs = {
        "group_col": options.group_col,
        "time_col": options.time_col,
        "balance": options.balance,
    }
    return config.SplitConfig(
        options.split_mode, options.test_size, options.val_size, options.seed, **kwargs
    )


def _prompt_config(options: Options) -> config.PromptConfig:
    return config.PromptConfig(
        options.prompt_mode, include_prompt_text=options.use_prompt_text
    )


def _tokenizer_config(
    spark: SparkSession, options: Options, **shape: object
) -> config.TokenizerConfig:
    base_config = config.TokenizerConfig(**shape)
    vocab_config = (
        config_for_vocabulary(spark, options.vocabulary, base_config)
        if options.vocabulary
        else base_config
    )
    overrides = {name: vars(options)[name] for name in _SPECIAL_TOKEN_HELP}
    return replace(
        vocab_config,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _chunk_config(
    options: Options, tokenizer_config: config.TokenizerConfig
) -> config.ChunkConfig:
    stride = (
        options.chunk_size if options.chunk_stride is None else options.chunk_stride
    )
    return config.ChunkConfig(
        options.chunk_size, stride, pad_token_id=tokenizer_config.pad_id
    )


def _prepare_config(spark: SparkSession, options: Options) -> config.PrepareConfig:
    tokenizer_kwargs = {
        "max_length": options.max_length,
        "padding": options.padding,
        "truncation": options.truncation,
    }
    tokenizer_config = _tokenizer_config(spark, options, **tokenizer_kwargs)
    return config.PrepareConfig(
        prompt=_prompt_config(options),
        tokenizer=tokenizer_config,
        chunks=_chunk_config(options, tokenizer_config) if options.chunking else None,
        split=_split_config(options),
        digests=options.digests,
    )


def _column_mapping(text: str) -> tuple[str, str]:
    target_col, separator, source_col = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=OWN_NAME")
    return target_col, source_col


def _format_option(job: Parser) -> None:
    job.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="format of the input",
    )
    job.add_argument(
        "--schema",
        help="the input's columns, such as 'id string, answer string'; spares JSON a pass",
    )


def _response_options(job: Parser) -> None:
    _format_option(job)
    job.add_argument(
        "--column",
        action="append",
        default=[],
        type=_column_mapping,
        metavar="NAME=OWN_NAME",
        help="read one of the input's own columns as a response column, such as response_text=body",
    )


def _add_prompt_options(job: Parser, wording: bool) -> None:
    job.add_argument(
        "--prompt-mode", choices=config.PROMPT_MODES, default=config.PromptConfig.mode
    )
    job.add_argument(
        "--use-prompt-text",
        action=argparse.BooleanOptionalAction,
        default=wording,
        help="give the prompt's wording, not only its id (default: %(default)s)",
    )


def _model_input_options(job: Parser) -> None:
    _add_prompt_options(job, wording=False)
    job.add_argument(
        "--max-length", type=int, default=config.TokenizerConfig.max_length
    )


def _chunk_options(job: Parser) -> None:
    job.add_argument(
        "--vocabulary", help="a tokenizer.json; by default the installed byte-level BPE"
    )
    for name, description in _SPECIAL_TOKEN_HELP.items():
        job.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            help=f"the id that {description}, if not the vocabulary's",
        )
    job.add_argument("--chunk-size", type=int, default=128)
    job.add_argument(
        "--chunk-stride",
        type=int,
        help="step between chunks; by default the chunk size",
    )


def _split_options(job: Parser) -> None:
    job.add_argument(
        "--split-mode", choices=config.SPLIT_MODES, default=config.SplitConfig.mode
    )
    job.add_argument("--test-size", type=float, default=config.SplitConfig.test_size)
    job.add_argument("--val-size", type=float, default=config.SplitConfig.val_size)
    job.add_argument(
        "--balance",
        choices=config.SPLIT_BALANCES,
        default="keys",
        help="what the sizes are shares of",
    )
    job.add_argument("--seed", type=int, default=config.SplitConfig.seed)
    job.add_argument("--group-col", default=config.SplitConfig.group_col)
    job.add_argument("--time-col", default=config.SplitConfig.time_col)


def _preparation_options(job: Parser) -> None:
    _model_input_options(job)
    job.add_argument(
        "--padding",
        choices=config.PADDING_MODES,
        default=config.TokenizerConfig.padding,
    )
    job.add_argument(
        "--truncation", action=argparse.BooleanOptionalAction, default=True
    )
    job.add_argument(
        "--chunking", action="store_true", help="also store each row's token chunks"
    )
    job.add_argument(
        "--digests",
        action="store_true",
        help="also store digests, which make compare cheap",
    )
    _chunk_options(job)
    _split_options(job)


def _label_option(job: Parser) -> None:
    job.add_argument(
        "--num-labels",
        type=int,
        default=config.NUM_LABELS,
        help="scores run from 0 to one below this",
    )


def _scorer_options(job: Parser) -> None:
    _label_option(job)
    job.add_argument(
        "--hash-bits",
        type=int,
        default=ScorerConfig.hash_bits,
        help="words share 2**this features",
    )
    job.add_argument(
        "--prepared",
        action="store_true",
        help="the input is a folder that prepare wrote; use its split and prompt layout instead of these options",
    )
    _add_prompt_options(job, wording=True)


def _log_option(job: Parser) -> None:
    job.add_argument("--predictions", required=True, help="the scoring log, in Parquet")


def _build_parser() -> Parser:
    parser = Parser(
        prog="rubric-spark",
        description="Prepare, score and evaluate written responses.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str,
        handler: Callable[[SparkSession, Options], object],
        *options: Callable[[Parser], None],
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="file or folder to read")
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the results; earlier results in it are kept",
        )
        for add_options in options:
            add_options(subparser)
        return subparser

    add_job("prepare", _prepare, _response_options, _preparation_options)
    add_job("prepare-uploads", _prepare_uploads, _format_option, _preparation_options)
    add_job("chunk-documents", _chunk_documents, _response_options, _chunk_options)
    reencode_parser = add_job("reencode", _reencode, _chunk_options)
    reencode_parser.add_argument("--text-col", default="model_text")
    reencode_parser.add_argument(
        "--names",
        nargs=3,
        default=ChunkColumns.prefixed("new_"),
        metavar=("IDS", "MASK", "NUMBER"),
        help="the names of the three added columns",
    )
    add_job("verify", _verify)
    compare_parser = add_job("compare", _compare)
    compare_parser.add_argument(
        "--old", required=True, help="the earlier run; --input is the later one"
    )
    compare_parser.add_argument(
        "--columns",
        nargs="+",
        default=prepare.DIGEST_COLUMNS,
        help="the columns to compare",
    )
    add_job("ingest", _ingest, _format_option)
    merge_parser = add_job("merge", _merge, _response_options)
    merge_parser.add_argument(
        "--name", required=True, help="the delivery's name; each is merged once"
    )
    add_job("screen", _screen, _response_options)
    publish_parser = add_job("publish", _publish, _format_option)
    publish_parser.add_argument(
        "--name", required=True, help="the load's name; each is applied once"
    )
    publish_parser.add_argument(
        "--compact",
        action="store_true",
        help="rewrite the table as one folder, a row per key",
    )
    add_job("evaluate", _evaluate, _response_options, _split_options, _log_option)
    slices_parser = add_job("weak-slices", _weak_slices, _response_options, _log_option)
    slices_parser.add_argument(
        "--students", required=True, help="the roster, in Parquet"
    )
    slices_parser.add_argument(
        "--attributes", nargs="+", default=SliceSearch.attributes
    )
    slices_parser.add_argument(
        "--min-size",
        type=int,
        default=SliceSearch.min_size,
        help="fewest pairs inside and outside",
    )
    slices_parser.add_argument(
        "--false-discovery-rate", type=float, default=SliceSearch.false_discovery_rate
    )
    slices_parser.add_argument(
        "--causes",
        action="store_true",
        help="also tell causes from slices that only echo them",
    )
    examples_parser = add_job(
        "examples",
        _examples,
        _response_options,
        _split_options,
        _log_option,
        _label_option,
    )
    examples_parser.add_argument(
        "--count", type=int, default=3, help="examples per error"
    )
    examples_parser.set_defaults(split_mode="time")
    train_parser = add_job(
        "train", _train, _response_options, _split_options, _scorer_options
    )
    train_parser.add_argument(
        "--ordinal",
        action="store_true",
        help="treat scores as ordered, not as unrelated classes",
    )
    train_parser.add_argument(
        "--l2",
        type=float,
        default=ScorerConfig.l2,
        help="penalty, weighed against the summed loss",
    )
    train_parser.add_argument(
        "--tolerance",
        type=float,
        default=ScorerConfig.tolerance,
        help="at which the fit ends",
    )
    train_parser.add_argument(
        "--max-iter",
        type=int,
        default=ScorerConfig.max_iter,
        help="give up after so many iterations",
    )
    epochs_parser = add_job(
        "train-epochs",
        _train_epochs,
        _response_options,
        _split_options,
        _scorer_options,
    )
    epochs_parser.add_argument(
        "--start",
        help="a model that train-epochs saved, to go on from with its own settings",
    )
    epochs_parser.add_argument("--epochs", type=int, default=TrainingConfig.epochs)
    epochs_parser.add_argument(
        "--batch-rows",
        type=int,
        default=TrainingConfig.batch_rows,
        help="rows per step, at first",
    )
    epochs_parser.add_argument(
        "--batch-growth",
        type=float,
        default=TrainingConfig.batch_growth,
        help="0 keeps that size",
    )
    epochs_parser.add_argument(
        "--learning-rate", type=float, default=TrainingConfig.learning_rate
    )
    score_sets_parser = add_job("score-sets", _score_sets)
    score_sets_parser.add_argument(
        "--level", type=float, default=DEFAULT_LEVEL, help="the coverage"
    )
    score_sets_parser.add_argument(
        "--by-score", action="store_true", help="keep that level for every human score"
    )
    adopt_parser = add_job("adopt", _adopt, _model_input_options, _label_option)
    adopt_parser.add_argument(
        "--name",
        help="take the model of this name from a table of model_name and model_file",
    )
    adopt_parser.add_argument(
        "--whole-text",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="pool all windows",
    )
    score_parser = add_job("score", _score, _response_options)
    score_parser.add_argument(
        "--model", required=True, help="the folder of a saved model"
    )
    score_parser.add_argument(
        "--calibration",
        help="a folder that score-sets wrote for this model; adds each score set",
    )
    stream_parser = add_job("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="such as '10 minutes'; by default the job ends once it has caught up",
    )
    stream_parser.add_argument("--model", help="for score: the folder of a saved model")
    stream_parser.add_argument(
        "--predictions", help="for match: the folder in which predictions appear"
    )
    add_job("query", _query).add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    return parser
