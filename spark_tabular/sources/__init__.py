"""Sources and sinks: labelled exports, result files, model folders and run tables."""
