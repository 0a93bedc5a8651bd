"""Pure ``DataFrame -> DataFrame`` building blocks; none of them collects."""
