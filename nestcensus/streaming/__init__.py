"""Streaming jobs that incrementally update result tables as new input files arrive.

Each job processes the available data, checkpoints under ``output_dir`` and returns the result
table. Rerunning with the same ``output_dir``, even after a crash, processes only new data.
Records can arrive years late and must never be dropped, so no job uses a watermark.
"""
