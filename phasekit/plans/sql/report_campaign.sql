SELECT * FROM ({report_phases}) AS phases WHERE row_num <> 1
