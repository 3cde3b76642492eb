"""Run specs shipped with the library, loadable by name."""

from __future__ import annotations

from pathlib import Path

from lakeloom.plans.spec import RunSpec

SPEC_DIR = Path(__file__).parent


def load_spec(name: str) -> RunSpec:
    """A shipped spec by name: ``titles``, ``media``, ``crew_names``, ``orders`` or ``catalog_links``."""
    return RunSpec.load(SPEC_DIR / f"{name}.yaml")


def spec_names() -> list[str]:
    return sorted(p.stem for p in SPEC_DIR.glob("*.yaml"))
