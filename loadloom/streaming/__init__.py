"""Tables maintained incrementally by Structured Streaming jobs.

Readings may arrive weeks late and must still be included, so no watermark could bound a state store.
The jobs keep their state in stored tables instead, read only the part that a batch affects, and use
the same block-wise operators as the batch jobs, so that a skewed series never causes a straggler task.
"""
