"""Structured Streaming jobs over the clean reading topic and the landing folder.

* ``alerts``   threshold alerts (stateless filters) and their tagged union;
* ``windows``  the watermarked tumbling mean, plus exact batch outcomes for one
  trigger (``closed_windows``) and for one message per trigger (``replay_per_message``);
* ``ingest``   landing-folder ingest into the raw zone or straight into the clean table;
* ``runner``   starting, draining and fanning out queries, each with its own checkpoint;
* ``jobs``     the stream jobs bound to tables in a folder;
* ``sql``      expected-result SQL for the stream jobs.

Every transformation is an ordinary DataFrame function, so the same code runs on a
streaming DataFrame (``readStream``) or on a batch one."""
