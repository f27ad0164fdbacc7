"""The library stands alone: it imports nothing outside its own package and
PySpark's ecosystem, and every job module imports cleanly."""

from __future__ import annotations

import ast
import importlib
import pathlib
import sys

import aerostrata

PACKAGE = pathlib.Path(aerostrata.__file__).parent


def _imports(path: pathlib.Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module and node.level == 0:
            names.add(node.module.split(".")[0])
    return names


def test_library_imports_only_its_own_package_and_public_libraries():
    allowed = {"aerostrata", "pyspark", "pyarrow", "pandas", "numpy", "ahocorasick", "regex",
               "tokenizers", "xxhash", *sys.stdlib_module_names}
    for path in PACKAGE.rglob("*.py"):
        assert _imports(path) <= allowed, (path, _imports(path) - allowed)


def test_every_module_imports():
    for path in PACKAGE.rglob("*.py"):
        rel = path.relative_to(PACKAGE.parent).with_suffix("")
        importlib.import_module(".".join(rel.parts).replace(".__init__", ""))
