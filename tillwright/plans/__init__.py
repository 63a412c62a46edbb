"""The restartable warehouse refresh, its tasks and their quality gates."""
