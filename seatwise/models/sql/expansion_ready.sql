SELECT company_id, flag_expansion_ready FROM rpt_expansion_candidates
