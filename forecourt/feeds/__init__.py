"""Stages of the sales, series and recall feeds: landing, validation, cleaning, quality gate and staging."""
