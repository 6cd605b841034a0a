"""Structured Streaming jobs.

Reports can arrive weeks late and must still be counted, so no job drops rows behind a watermark.
Each job persists its result in stored tables and can be stopped and resumed at any point. The
entry points that take a data directory process all available input and return the result.
"""
