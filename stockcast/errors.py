"""Exceptions raised when a job cannot process its input."""


class StockcastError(Exception):
    """Base class for this package's exceptions."""


class HeaderError(StockcastError):
    """A file's header is missing a required column or contains a duplicate."""


class SchemaMismatchError(StockcastError):
    """A table's columns do not match the declared schema."""


class NotEnoughDataError(StockcastError):
    """No rows are left to fit or test a model on."""


class TooManyValuesError(StockcastError):
    """A list of values, such as the warehouses in a feature matrix, exceeds its cardinality limit."""


class ConvergenceError(StockcastError):
    """An iterative fit did not converge within its tolerance."""


class LoadError(StockcastError):
    """A database load failed; the target table is unchanged."""
