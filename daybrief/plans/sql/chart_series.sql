SELECT layout, date, metric, panel, mark, value FROM {{chart_annotations}}
