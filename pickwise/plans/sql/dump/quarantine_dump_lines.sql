SELECT line_id, collector, reason FROM {{parsed_lines}} WHERE reason IS NOT NULL
