"""Check that no package imports from a higher layer, so lower layers can be used on their own."""

import ast
from pathlib import Path

import pytest

import loadbay

LAYERS = [
    "functions",
    "sources",
    "operators",
    "plans",
    "models",
    "streaming",
    "queries",
]


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_higher_layers(layer):
    higher_layers = tuple(
        f"loadbay.{name}" for name in [*LAYERS[LAYERS.index(layer) + 1 :], "cli", "llm"]
    )
    for path in Path(loadbay.__file__).with_name(layer).glob("*.py"):
        nodes = ast.walk(ast.parse(path.read_text(encoding="utf-8")))
        imported = [node.module for node in nodes if isinstance(node, ast.ImportFrom)]
        assert not [
            module for module in imported if module.startswith(higher_layers)
        ], path.name
