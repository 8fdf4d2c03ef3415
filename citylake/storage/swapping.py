"""All-or-nothing directory replacement: new contents are staged, then renamed into place once complete.

Replaced data is never deleted. It is archived in the directory's journal, where it can be restored or left to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from citylake.storage.files import HadoopPath

# Spark's readers skip names that start with an underscore.
_JOURNAL_DIR = "_journal"
_INCOMING_DIR = "incoming"


def get_journal_path(directory: HadoopPath) -> HadoopPath:
    """Return the path of a directory's journal, which is stored alongside it so that it survives a replacement."""
    return directory.parent / _JOURNAL_DIR / directory.name


def new_archive_path(directory: HadoopPath) -> HadoopPath:
    """Return a unique, timestamped path for archiving the data replaced by one change to the directory."""
    return (
        get_journal_path(directory)
        / "replaced"
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


def archive_and_replace(
    source: HadoopPath, target: HadoopPath, archive: HadoopPath
) -> None:
    """Archive the target if it exists, then move the fully written source directory into its place."""
    if target.exists():
        target.move_to(archive)
    source.move_to(target)


def replace_folder(target: HadoopPath, write_fn: Callable[[HadoopPath], None]) -> None:
    """Replace the target with the directory that ``write_fn`` creates. A failed write leaves the target unchanged."""
    journal = get_journal_path(finish_replacement(target))
    with journal.working_folder("writing") as temp_dir:
        write_fn(temp_dir / "content")
        (temp_dir / "content").move_to(journal / _INCOMING_DIR)
    archive_and_replace(journal / _INCOMING_DIR, target, new_archive_path(target))


def finish_replacement(target: HadoopPath) -> HadoopPath:
    """Complete any replacement that was interrupted between renames. Returns the target."""
    incoming = get_journal_path(target) / _INCOMING_DIR
    if incoming.exists():
        archive_and_replace(incoming, target, new_archive_path(target))
    return target
