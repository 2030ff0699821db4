"""The commands' names and options."""

import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping

from tripflow.cli import commands
from tripflow.functions.labels import ALL_BOROUGHS, DAY_NAMES
from tripflow.jobs.serving import MODEL_NAMES
from tripflow.jobs.tuning import DEPTHS
from tripflow.models.serving import DURATION
from tripflow.models.training import DEFAULT_BOOSTING
from tripflow.plans.catalog import QUERIES
from tripflow.schemas import FLEETS, YELLOW
from tripflow.sources.lake import Lake
from tripflow.sources.layout import TARGET_ROWS_PER_FILE
from tripflow.streaming.sinks import TRIGGER_SECONDS
from tripflow.streaming.sources import FILES_PER_BATCH


def build_parser() -> ArgumentParser:
    """A parser whose result names the function to call as ``action``."""
    parser = ArgumentParser(
        "tripflow", description="Cab trip lakehouse and fare estimator."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        action: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        name = action.__name__.replace("_", "-")
        summary = _get_doc_summary(action)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)

    command(
        commands.run,
        _bronze,
        _lake,
        _datasets,
        _stages,
        _make_boosting_args_adder(),
        _result,
    )
    command(commands.check_bronze, _bronze, _result)
    command(commands.silver, _bronze, _lake, _datasets, _reload, _result)
    command(commands.changes, _bronze, _lake, _datasets, _result)
    command(commands.rejects, _bronze, _datasets, _target, _result)
    command(commands.balance, _lake, _target, _file_size, _result)
    command(commands.gold, _lake, _result)
    command(commands.merge_pairs, _bronze, _lake, _datasets, _result)
    command(commands.refresh, _bronze, _lake, _datasets, _totals, _result)
    command(commands.train, _lake, _make_boosting_args_adder(), _side_by_side, _result)
    command(
        commands.tune,
        _lake,
        _model,
        _depths,
        _make_boosting_args_adder(searched="depth"),
        _result,
    )
    command(
        commands.grow,
        _lake,
        _model,
        _make_boosting_args_adder(searched="trees"),
        _result,
    )
    command(commands.promote, _lake, _policy, _result)
    command(commands.check_serving, _bronze, _lake, _served_models, _result)
    command(commands.predict, _lake, _served_models, _target, _result)
    command(commands.quote, _bronze, _lake, _served_models, _requests, _view, _result)
    command(commands.ask, _bronze, _lake, _served_models, _form, _view, _result)
    command(commands.stream_trips, _trip_stream, _target, _stream)
    command(
        commands.stream_quotes,
        _bronze,
        _lake,
        _served_models,
        _requests,
        _target,
        _stream,
    )
    command(commands.stream_table, _published_table, _result)
    command(commands.report, _make_choice_args_adder(commands.REPORTS), _lake, _result)
    command(commands.query, _make_choice_args_adder(QUERIES), _data, _result)
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_choices(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {_get_doc_summary(function)}"
        for name, function in functions.items()
    )


def _make_choice_args_adder(
    functions: Mapping[str, Callable],
) -> Callable[[ArgumentParser], None]:
    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "name", choices=functions, metavar="NAME", help="one of those below"
        )
        parser.epilog = _format_choices(functions)

    return add_options


def _view(parser: ArgumentParser) -> None:
    purpose = "one of those below (%(default)s)"
    parser.add_argument("--view", choices=commands.VIEWS, default="page", help=purpose)
    parser.epilog = _format_choices(commands.VIEWS)


def _bronze(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bronze", required=True, help="folder of raw trips and the zone list"
    )


def _data(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of input tables")


def _lake(parser: ArgumentParser) -> None:
    purpose = "folder of silver, gold, the model registry and the run log"
    parser.add_argument("--lake", required=True, type=Lake.under, help=purpose)


def _target(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="folder to write to")


def _requests(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="folder of Parquet quote requests"
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="store the whole result in this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show (%(default)s)"
    )
    parser.add_argument(
        "--vertical", action="store_true", help="show one column per line"
    )


def _datasets(parser: ArgumentParser) -> None:
    def dataset(text: str) -> tuple[str, ...]:
        if match := re.fullmatch(
            rf"({'|'.join(FLEETS)}):([0-9]{{4}}-[0-9]{{2}})", text
        ):
            return match.groups()
        raise ArgumentTypeError(f"{text!r} is not like green:2024-01")

    purpose = "the monthly files to take (all)"
    parser.add_argument(
        "--datasets", nargs="+", type=dataset, metavar="FLEET:MONTH", help=purpose
    )


def _totals(parser: ArgumentParser) -> None:
    purpose = "then read all tables and show their control totals"
    parser.add_argument("--totals", action="store_true", help=purpose)


def _side_by_side(parser: ArgumentParser) -> None:
    purpose = "fit the models at the same time, which is faster and needs more memory"
    parser.add_argument("--side-by-side", action="store_true", help=purpose)


def _published_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=commands.PUBLISHED_TABLES, help="the stream that keeps it"
    )
    parser.add_argument("--table", required=True, help="that stream's target folder")


def _reload(parser: ArgumentParser) -> None:
    purpose = "replace only the loaded months, not the whole table"
    parser.add_argument("--keep-other-months", action="store_true", help=purpose)


def _file_size(parser: ArgumentParser) -> None:
    purpose = "about the most rows in a file (%(default)s)"
    parser.add_argument(
        "--rows-per-file", type=int, default=TARGET_ROWS_PER_FILE, help=purpose
    )


def _stages(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--no-load", action="store_true", help="keep silver and gold as they are"
    )
    parser.add_argument(
        "--no-train", action="store_true", help="keep the models as they are"
    )
    parser.add_argument(
        "--skip-existing", action="store_true", help="resume an earlier run"
    )


def _make_boosting_args_adder(
    searched: str | None = None,
) -> Callable[[ArgumentParser], None]:
    """The settings of a fit, without the one that the command searches for."""

    def add_options(parser: ArgumentParser) -> None:
        for name, value in vars(DEFAULT_BOOSTING).items():
            if name == searched:
                parser.set_defaults(**{name: value})
            else:
                parser.add_argument(
                    f"--{name}", type=type(value), default=value, help=f"({value})"
                )

    return add_options


def _model(parser: ArgumentParser) -> None:
    parser.add_argument("--model", choices=MODEL_NAMES, default=DURATION.model_name)


def _depths(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--depths", nargs="+", type=int, default=DEPTHS, help="%(default)s"
    )


def _policy(parser: ArgumentParser) -> None:
    parser.add_argument("policy", choices=commands.POLICIES)
    parser.add_argument(
        "--models", nargs="+", metavar="NAME", help="the models to promote (all)"
    )


def _served_models(parser: ArgumentParser) -> None:
    names = ("FARE", "DURATION")
    parser.add_argument(
        "--models", nargs=2, default=MODEL_NAMES, metavar=names, help="%(default)s"
    )


def _form(parser: ArgumentParser) -> None:
    fleets = [fleet.display_name for fleet in FLEETS.values()]
    parser.add_argument("origin", help="name of a zone")
    parser.add_argument("destination", help="name of a zone")
    parser.add_argument(
        "--hour", type=int, choices=range(24), default=8, metavar="0..23"
    )
    parser.add_argument("--day", choices=DAY_NAMES, default=DAY_NAMES[0])
    parser.add_argument(
        "--month", type=int, choices=range(1, 13), default=1, metavar="1..12"
    )
    parser.add_argument("--fleet", choices=fleets, default=YELLOW.display_name)
    parser.add_argument(
        "--borough", default=ALL_BOROUGHS, help="rank destinations only in here"
    )


def _trip_stream(parser: ArgumentParser) -> None:
    _make_choice_args_adder(commands.TRIP_STREAMS)(parser)
    for fleet in FLEETS:
        parser.add_argument(
            f"--{fleet}", metavar="FOLDER", help=f"where {fleet} files arrive"
        )
    parser.add_argument(
        "--bronze", help="folder of the zone list, for the silver stream"
    )
    parser.add_argument(
        "--lake", type=Lake.under, help="lake of the models, for error_monitor"
    )
    _served_models(parser)


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder to restart the stream from"
    )
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument("--trigger-seconds", type=int, default=TRIGGER_SECONDS)
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop after the backlog"
    )
