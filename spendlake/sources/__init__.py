"""Raw-file readers, lake table storage and the named input tables of a data folder."""

from spendlake.sources.folder import load
from spendlake.sources.storage import (
    append_rows,
    checkpoint_root,
    read_table,
    replace_partition,
    replace_table,
    scratch_folder,
)

__all__ = [
    "append_rows",
    "checkpoint_root",
    "load",
    "read_table",
    "replace_partition",
    "replace_table",
    "scratch_folder",
]
