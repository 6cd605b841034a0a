"""Exceptions that abort a job because its input or output cannot be trusted."""


class LayoutError(ValueError):
    """A feed does not match its schema: a field is missing or has the wrong type."""


class ControlTotalError(RuntimeError):
    """The output's control totals do not match the input's."""


class TableReservedError(RuntimeError):
    """A table is reserved by an interrupted job that must finish before another can modify it."""


class LostCheckpointError(RuntimeError):
    """A stream has written rows but lost the checkpoint that tracks its processed input."""
