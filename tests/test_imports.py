"""Every module imports without a running session (no Column built at
import time)."""

import importlib
import pkgutil

import lakeworks


def test_all_modules_import():
    names = [m.name for m in pkgutil.walk_packages(lakeworks.__path__, "lakeworks.")]
    for name in names:
        importlib.import_module(name)
    assert "lakeworks.plans.taxi" in names
