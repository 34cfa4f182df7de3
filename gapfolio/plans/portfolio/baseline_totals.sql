SELECT concept_id, period, sum(global_works)::BIGINT AS global_works FROM concept_baseline GROUP BY ALL
