"""Writing job outputs: keyed topics, routed outputs, quarantine and audit tables."""

from tillwave.sinks.outputs import Outputs, keyed_json

__all__ = ["Outputs", "keyed_json"]
