"""Opening files from inside tasks, which reach file systems through Arrow and not Hadoop."""

import sys

from pyarrow import fs
from pyspark import cloudpickle

# This module travels with the plan, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an absolute path or URI. Arrow calls Hadoop's ``s3a`` scheme ``s3``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
