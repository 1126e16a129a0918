"""Measure a function's memory allocations in the current process."""

import tracemalloc


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak bytes used by Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
