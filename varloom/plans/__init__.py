"""Multi-step workflows that write their outputs, including the restartable end-to-end pipeline."""
