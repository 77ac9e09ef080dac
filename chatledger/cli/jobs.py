"""Commands to list, describe and run the jobs that process the raw tables."""

import inspect
from argparse import ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date
from typing import Any

from chatledger import catalog
from chatledger.cli.arguments import (
    add_command,
    add_config_arguments,
    load_config_from_args,
    key_file,
    key_files,
)
from chatledger.functions.fernet import FernetKey
from chatledger.runtime import session
from chatledger.sinks.outputs import FORMAT_OPTIONS, Output

# Parsers for --set values, keyed by the job parameter's type annotation.
_KEY_PARSERS = {FernetKey | None: key_file, Sequence[FernetKey]: key_files}
_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}


def register(subparsers) -> None:
    """Register this module's subcommands."""
    add_command(subparsers, "list", list_jobs)

    describe_parser = add_command(subparsers, "describe", describe_job)
    job_parser = add_command(subparsers, "job", run_job)
    for parser in (describe_parser, job_parser):
        parser.add_argument(
            "name", choices=catalog.jobs(), metavar="NAME", help="see: list"
        )
    job_parser.add_argument(
        "--data", required=True, help="the folder with the raw tables"
    )
    job_parser.add_argument(
        "--out", help="a new folder for the result; by default its start is shown"
    )
    job_parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    job_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    add_config_arguments(job_parser, required=False)


def list_jobs(options: Namespace) -> None:
    """List the available jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name:33}{catalog.get_job_summary(job)}")


def describe_job(options: Namespace) -> None:
    """Describe a job and its parameters."""
    job = catalog.jobs()[options.name]
    print(inspect.getdoc(job), end="\n\n")
    for name, param in catalog.parameters(job).items():
        if name == "config":
            print("--root, --protected-root, --config  (default: a new work folder)")
        elif name == "folder":
            print("--set folder=PATH  (default: a new work folder)")
        elif param.annotation in _KEY_PARSERS:
            print(f"--set {name}=FILE  (default: from the environment)")
        else:
            print(f"--set {name}={param.default}")


def run_job(options: Namespace) -> None:
    """Run a job on the raw tables."""
    job = catalog.jobs()[options.name]
    job_kwargs = _build_job_arguments(job, options)
    result_df = job(session.build_session(options.name), options.data, **job_kwargs)
    if options.out:
        Output.new_folder(options.out, options.format).write(result_df)
    else:
        result_df.show()


def _build_job_arguments(job: catalog.Job, options: Namespace) -> dict[str, Any]:
    param_types = {
        name: param.annotation for name, param in catalog.parameters(job).items()
    }
    job_kwargs = {}
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        parse_value = (_ARGUMENT_PARSERS | _KEY_PARSERS).get(param_types.get(name))
        if parse_value is None:
            raise SystemExit(f"cannot set {name!r}; see: describe {options.name}")
        try:
            job_kwargs[name] = parse_value(raw_value)
        except (ArgumentTypeError, ValueError) as error:
            raise SystemExit(f"cannot set {name!r}: {error}") from error

    if options.root or options.protected_root or options.config:
        if "config" not in param_types:
            raise SystemExit(f"{options.name} takes no configuration")
        job_kwargs["config"] = load_config_from_args(options)
    return job_kwargs
