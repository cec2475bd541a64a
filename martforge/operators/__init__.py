"""DataFrame -> DataFrame operators: current versions, calendar, dimensions,
facts, reports, analytics, audits and estimators."""
