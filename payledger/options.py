"""Command-line options for deployment settings and named query parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from payledger.functions.times import utc_now
from payledger.settings import SPARK_CONF_KEYS

_SETTING_HELP = {
    "token": "address of the tracked token",
    "namespace": "parent of the providers",
    "sender_prefix": "start of the senders' names",
    "safety_buffer": "blocks to wait for before a block is confirmed",
}


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def add_settings(parser: argparse.ArgumentParser) -> None:
    """Add options that override the settings from the deployment's setup or last run."""
    group = parser.add_argument_group(
        "settings", "default: as at the setup or the last sync"
    )
    for name, help_text in _SETTING_HELP.items():
        group.add_argument(
            _to_cli_flag(name),
            type=int if name == "safety_buffer" else str,
            help=help_text,
        )


def session_settings(args: argparse.Namespace) -> dict[str, str]:
    """Return the settings passed on the command line, keyed by Spark config key."""
    overrides = {
        conf_key: getattr(args, name) for name, conf_key in SPARK_CONF_KEYS.items()
    }
    return {
        conf_key: str(value)
        for conf_key, value in overrides.items()
        if value is not None
    }


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def add_query_parameters(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add an option for each query parameter after the Spark session and input directory."""
    for param in _get_query_parameters(query):
        param_type = param.annotation
        default = param.default
        if param_type is datetime:
            kwargs = {"type": datetime.fromisoformat, "default": utc_now()}
        elif param_type == Sequence[str]:
            kwargs = {"nargs": "+", "default": default}
        else:
            kwargs = {"type": param_type, "default": default}
        parser.add_argument(
            _to_cli_flag(param.name), help="default: %(default)s", **kwargs
        )


def query_arguments(args: argparse.Namespace, query: Callable) -> dict[str, Any]:
    """Return the parsed values of the options added by `add_query_parameters`."""
    return {
        param.name: getattr(args, param.name) for param in _get_query_parameters(query)
    }
