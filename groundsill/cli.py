"""Command-line interface. Options and URIs are validated before Spark starts."""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from groundsill import jobs
from groundsill.functions.grids import DETAIL_ZOOM, MAX_ZOOM
from groundsill.plans.catalogue import (
    get_all_queries,
    get_query_description,
    writes_output,
)
from groundsill.sinks.ingest import IngestResult, ingest_lines, ingest_listed
from groundsill.sinks.resumable import ResumableExport
from groundsill.sinks.terrain_store import TerrainStore
from groundsill.sources.geojson import read_text_lines
from groundsill.sources.tables import SCHEMAS, read_table
from groundsill.sources.terrain import TerrainFiles, TerrainSource
from groundsill.storage import MAX_CONCURRENT_REQUESTS, Folder
from groundsill.workspace import validate_output_folder

Options = argparse.Namespace


def _get_spark_session() -> SparkSession:
    cleanup_conf = {"spark.cleaner.referenceTracking.cleanCheckpoints": True}
    return (
        SparkSession.builder.appName("groundsill")
        .config(map=cleanup_conf)
        .getOrCreate()
    )


def _load_terrain_files(spark: SparkSession, options: Options) -> TerrainFiles:
    if options.terrain:
        return TerrainFiles.in_folder(spark, options.terrain)
    return TerrainFiles(read_table(spark, options.data, "terrain_files"))


def _load_terrain_source(spark: SparkSession, options: Options) -> TerrainSource:
    return (
        TerrainStore(spark, options.terrain_store)
        if options.terrain_store
        else _load_terrain_files(spark, options)
    )


def _ingest_footprints(
    spark: SparkSession, options: Options, folder: Folder
) -> IngestResult:
    if options.lines:
        return ingest_lines(read_text_lines(spark, options.lines), folder)
    if options.all_buildings:
        load_list, source_files = (
            read_table(spark, options.data, name)
            for name in ("load_list", "source_files")
        )
        return ingest_listed(load_list, folder, options.layer, source_files)
    if options.load_list:
        load_list = spark.read.csv(
            options.load_list, SCHEMAS["load_list"], header=True, enforceSchema=False
        )
    else:
        load_list = spark.createDataFrame(
            [(uri, None) for uri in options.buildings], SCHEMAS["load_list"]
        )
    return ingest_listed(load_list, folder, options.layer)


def _footprints(spark: SparkSession, options: Options, folder: Folder) -> DataFrame:
    ingest_result = _ingest_footprints(spark, options, folder)
    totals = ingest_result.totals()
    print(f"Loaded {totals.n_accepted} footprints from {totals.n_files} files.")
    print(
        f"Set aside {totals.n_rejected} features and {totals.n_bad_files} files; the reasons are in {folder.uri}."
    )
    return ingest_result.footprints


def _run_tiles(options: Options) -> None:
    spark = _get_spark_session()
    folder = Folder(options.output.uri, options.uploads)
    validate_output_folder(
        spark, folder, fresh=not options.resume, public=options.public
    )
    terrain = _load_terrain_source(spark, options)
    load_footprints = partial(_footprints, spark, options, folder.sub("_tables"))
    if options.resume:
        export = ResumableExport(spark, folder)
        if not export.is_started():
            export.start(load_footprints(), terrain, options.zoom)
        export.run(options.gzip, options.public)
    elif options.bundles:
        jobs.export_bundles(
            load_footprints(), terrain, folder, options.zoom, options.public
        )
    else:
        jobs.export_tiles(
            load_footprints(),
            terrain,
            folder,
            options.zoom,
            options.gzip,
            options.public,
        )
    print(f"All tiles are in {folder.uri}.")


def _run_statistics(options: Options) -> None:
    spark = _get_spark_session()
    folder = validate_output_folder(spark, options.output)
    terrain = _load_terrain_source(spark, options)
    footprints = _footprints(spark, options, folder)
    jobs.write_statistics(footprints, terrain, folder)
    print(f"The statistics are in {folder.child('statistics')}.")


def _run_ingest_terrain(options: Options) -> None:
    spark = _get_spark_session()
    store = TerrainStore.ingest(
        _load_terrain_files(spark, options),
        validate_output_folder(spark, options.output),
    )
    store.catalogue.groupBy("status").count().show()


def _run_query(options: Options) -> None:
    query_kwargs = {"output": options.output.uri} if options.output else {}
    result_df = get_all_queries()[options.name](
        _get_spark_session(), options.data, **query_kwargs
    )
    if options.result:
        result_df.write.parquet(options.result.uri)
    else:
        result_df.show()


def _list_queries(_: Options) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:<28}{get_query_description(query)}")


def _parse_folder(uri: str) -> Folder:
    try:
        return Folder(uri)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_footprint_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--buildings",
        metavar="URI",
        action="append",
        help="a zip or GeoJSON file; may be repeated",
    )
    source_group.add_argument(
        "--load-list",
        metavar="CSV",
        help="a list of such files, with the header uri,layer",
    )
    source_group.add_argument(
        "--all-buildings",
        action="store_true",
        help="all listed files of the tables in --data",
    )
    source_group.add_argument(
        "--lines",
        metavar="PATH",
        action="append",
        help="unpacked GeoJSON, read by many tasks",
    )
    parser.add_argument(
        "--layer",
        action="append",
        default=[],
        help="only this layer of the list; may be repeated",
    )


def _add_terrain_options(
    parser: argparse.ArgumentParser, ingested_too: bool = True
) -> None:
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="input tables; terrain_files is the default terrain",
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--terrain",
        metavar="URI",
        type=_parse_folder,
        help="a folder of files like N40/N40W080.hgt.gz",
    )
    if ingested_too:
        source_group.add_argument(
            "--terrain-store",
            metavar="URI",
            type=_parse_folder,
            help="the output of ingest-terrain",
        )
    parser.add_argument(
        "--output",
        metavar="URI",
        type=_parse_folder,
        required=True,
        help="a folder or bucket prefix",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "groundsill", description="Elevations under building footprints, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    tiles = subparsers.add_parser(
        "tiles", help="write vector tiles of footprints with their elevation ranges"
    )
    _add_footprint_options(tiles)
    _add_terrain_options(tiles)
    tiles.add_argument(
        "--zoom",
        type=int,
        choices=range(MAX_ZOOM + 1),
        default=DETAIL_ZOOM,
        metavar="ZOOM",
    )
    tiles.add_argument(
        "--no-gzip",
        dest="gzip",
        action="store_false",
        help="leave tile files uncompressed",
    )
    tiles.add_argument(
        "--public",
        action="store_true",
        help="let anyone read the objects in an S3 bucket",
    )
    tiles.add_argument(
        "--uploads",
        type=int,
        default=MAX_CONCURRENT_REQUESTS,
        metavar="N",
        help="tiles a task sends at once",
    )
    mode_group = tiles.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--bundles",
        action="store_true",
        help="write zip bundles instead of single files",
    )
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="keep what an earlier run with --resume has finished",
    )
    tiles.set_defaults(run=_run_tiles)

    statistics = subparsers.add_parser(
        "statistics",
        help="write a table of each footprint's histogram, range and errors",
    )
    _add_footprint_options(statistics)
    _add_terrain_options(statistics)
    statistics.set_defaults(run=_run_statistics)

    ingest_terrain = subparsers.add_parser(
        "ingest-terrain", help="decode the terrain once, for --terrain-store"
    )
    _add_terrain_options(ingest_terrain, ingested_too=False)
    ingest_terrain.set_defaults(run=_run_ingest_terrain)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.add_argument(
        "name",
        metavar="NAME",
        choices=get_all_queries(),
        help="one of those that 'list' shows",
    )
    query.add_argument(
        "--data", metavar="FOLDER", required=True, help="the input tables"
    )
    query.add_argument(
        "--output",
        metavar="URI",
        type=_parse_folder,
        help="where a job puts its files and tables",
    )
    query.add_argument(
        "--result",
        metavar="URI",
        type=_parse_folder,
        help="a new folder for the result; else it is shown",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="name the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _find_option_conflict(options: Options) -> str | None:
    """Return an error message if the parsed options are invalid or incompatible, otherwise None."""
    provided = {name for name, value in vars(options).items() if value}
    if getattr(options, "uploads", 1) < 1:
        return "--uploads must be 1 or more"
    if "all_buildings" in provided and "data" not in provided:
        return "--all-buildings needs --data"
    if "layer" in provided and not provided & {"all_buildings", "load_list"}:
        return "--layer needs --load-list or --all-buildings"
    if "output" in provided and not provided & {"data", "terrain", "terrain_store"}:
        return "no terrain is given"
    if provided >= {"name", "output"} and not writes_output(
        get_all_queries()[options.name]
    ):
        return f"{options.name} writes nothing by itself; use --result"
    return None


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    options = parser.parse_args(arguments)
    if error_message := _find_option_conflict(options):
        parser.error(error_message)
    options.run(options)
