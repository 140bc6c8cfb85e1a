-- The sector report with its dimensions as text.
SELECT coalesce(COLUMNS(* EXCLUDE (pia, pim, certificado, comp_anual, comprometido, devengado))
                    ::VARCHAR, ''),
       pia, pim, certificado, comp_anual, comprometido, devengado
FROM (${sector_focus_report})
