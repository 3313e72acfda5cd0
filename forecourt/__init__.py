"""Forecourt: ETL pipelines that load raw vehicle sales, recalls and economic series into a star schema."""

from forecourt.operators.gates import GateError
from forecourt.session import build_session
from forecourt.sources.lake import Lake

__all__ = ["GateError", "Lake", "build_session"]
