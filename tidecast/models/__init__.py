"""Per-series model solvers in numpy, run by Spark inside grouped pandas functions."""

from __future__ import annotations

import ctypes

_blas_limited = False

# Entry points that set the thread count of the OpenBLAS builds numpy ships with.
_SET_THREADS = ("scipy_openblas_set_num_threads64_", "openblas_set_num_threads64_", "openblas_set_num_threads")


def single_threaded_blas() -> None:
    """Limit the loaded BLAS library to one thread in this process.

    Spark already runs one task per core; a multi-threaded BLAS inside each
    task oversubscribes the cores and makes the small solves of one series
    several times slower. Does nothing where no known BLAS is loaded.
    """
    global _blas_limited
    if _blas_limited:
        return
    _blas_limited = True
    try:
        with open("/proc/self/maps") as maps:
            paths = {line.split()[-1] for line in maps if "blas" in line.lower() and line.rstrip().endswith(".so")}
    except OSError:
        return
    for path in paths:
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for name in _SET_THREADS:
            fn = getattr(lib, name, None)
            if fn is not None:
                fn(1)
                break
