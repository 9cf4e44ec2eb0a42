"""Registry for looking up jobs, steps and their reference SQL by name."""

import functools
import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PLANS_FOLDER = Path(__file__).parent
SOURCE_TABLE_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
SOURCE_OVERRIDE_SEPARATOR = "__of__"


def _import_plan_modules(module_name: str) -> list[ModuleType]:
    subpackages = sorted(
        path.parent.name for path in PLANS_FOLDER.glob(f"*/{module_name}.py")
    )
    return [
        importlib.import_module(f"{__package__}.{subpackage}.{module_name}")
        for subpackage in subpackages
    ]


def _discover_public_functions(module_name: str) -> dict[str, Job]:
    return {
        name: member
        for module in _import_plan_modules(module_name)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by subpackage."""
    return _discover_public_functions("jobs")


def steps() -> dict[str, Job]:
    """Return all intermediate steps that can be inspected individually, keyed by name."""
    return _discover_public_functions("steps")


@functools.cache
def sql_definitions() -> dict[str, str]:
    """Return all `.sql` files and step `<NAME>_SQL` constants by name. They may reference each other as tables."""
    file_definitions = {
        path.stem: path.read_text(encoding="utf-8")
        for path in PLANS_FOLDER.glob("*/*.sql")
    }
    step_definitions = {
        name.removesuffix("_SQL").lower(): sql
        for module in _import_plan_modules("steps")
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }
    return file_definitions | step_definitions


def _resolve_sql_definition(name: str) -> str | None:
    """Return the SQL for `name`, if any. `a__of__b` resolves to definition `a` with `order_export` replaced by `b`."""
    base_name, _, source_override = name.partition(SOURCE_OVERRIDE_SEPARATOR)
    sql = sql_definitions().get(base_name)

    def rewrite_table_reference(match: re.Match) -> str:
        if match[0] == "order_export":
            return source_override
        return (
            match[0] + SOURCE_OVERRIDE_SEPARATOR + source_override
            if match[0] in sql_definitions()
            else match[0]
        )

    return (
        SOURCE_TABLE_PATTERN.sub(rewrite_table_reference, sql)
        if sql and source_override
        else sql
    )


def build_standalone_sql(query: str) -> str:
    """Prepend a DuckDB query's dependencies from `sql_definitions` as CTEs, so that it needs only the input tables."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in SOURCE_TABLE_PATTERN.findall(sql):
            if name not in ctes and (definition := _resolve_sql_definition(name)):
                add_dependencies(definition)
                ctes[name] = f"{name} AS MATERIALIZED (\n{definition}\n)"

    add_dependencies(query)
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{query}\n)"])
        + "\nSELECT * FROM result"
    )


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference query for a job or step, or None if it has none."""
    return (
        build_standalone_sql(sql_definitions()[name])
        if name in sql_definitions()
        else None
    )
