"""Batch jobs. Each ``run_*`` function reads input paths, writes to an output directory and returns
a DataFrame. All jobs are safe to rerun after an interruption and are exposed as CLI subcommands.
"""
