"""Argument helpers shared by the CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey


def add_command(
    subparsers, name: str, handler: Callable[[Namespace], None]
) -> ArgumentParser:
    """Add a subcommand that calls ``handler`` and uses its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(command=handler)
    return parser


def add_config_arguments(parser: ArgumentParser, required: bool = True) -> None:
    """Add the arguments read by `load_config_from_args`."""
    parser.add_argument(
        "--root", required=required, help="the root of the readable outputs"
    )
    parser.add_argument(
        "--protected-root", required=required, help="the root of encrypted copies"
    )
    parser.add_argument("--config", help="a TOML file that overrides the defaults")


def load_config_from_args(options: Namespace) -> Config:
    """Build a `Config` from the arguments added by `add_config_arguments`."""
    roots = options.root, options.protected_root
    if not all(roots):
        raise SystemExit("both --root and --protected-root are needed")
    return (
        Config.from_file(*roots, options.config)
        if options.config
        else Config.create(*roots)
    )


def key_file(path: str) -> FernetKey:
    """Read a Fernet key from a local file, since CLI arguments are visible to other host users."""
    try:
        return FernetKey.from_text(Path(path).read_text())
    except (OSError, ValueError):
        raise ArgumentTypeError(f"cannot read a Fernet key from {path}") from None


def key_files(paths: str) -> list[FernetKey]:
    """Read Fernet keys from a comma-separated list of local files."""
    return [key_file(path) for path in paths.split(",")]
