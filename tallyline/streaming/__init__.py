"""File-stream jobs that keep results current as files arrive.

All three share one pattern:

* the file source's checkpoint records which files each micro-batch took, so
  every file is processed exactly once and a restart resumes where it stopped;
* ``foreachBatch`` writes only the batch's own changes; now and then they are
  combined into a new base.  A replayed batch writes the same changes into the
  same folder, so replays change nothing;
* readers combine the base with the changes since.
"""

from tallyline.streaming.snapshots import ChangeStore

__all__ = ["ChangeStore"]
